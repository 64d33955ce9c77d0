"""Helper for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripfold.storage.checkpoints import Checkpoint


def start_batches(
    stream: DataFrame,
    checkpoint: Checkpoint,
    handle: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handle(batch_df, batch_id)`` on each micro-batch. A restart may replay the last one.

    With an ``interval`` such as ``"10 seconds"`` the query runs until it is stopped. Without one it
    processes the data available at startup and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.position)
        .trigger(**trigger)
        .start()
    )
