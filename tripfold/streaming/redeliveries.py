"""Deduplicate a message stream by removing broker redeliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfold.functions.times import seconds_between
from tripfold.operators.duplicates import deduplicate_by_key
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.day_table import DayPartitionedTable
from tripfold.streaming.batches import start_batches

MESSAGE_DEDUP_KEYS = ["message_id", "publish_time"]


def start_deduplication_stream(
    messages: DataFrame,
    checkpoint: Checkpoint,
    table: DayPartitionedTable,
    retention_seconds: float = 0,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first delivery of each message to ``table``, in the batch in which it arrives.

    A key is evicted from state once the stream is more than ``retention_seconds`` past its publish
    time; zero is enough if the stream is in arrival order. Unlike watermark-based deduplication,
    this never drops an unseen message, and it keeps the first delivery, not an arbitrary one.
    """
    state = checkpoint.state

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.is_done(batch_id):
            return
        last_batch_id = state.latest()
        new_rows = deduplicate_by_key(batch, MESSAGE_DEDUP_KEYS, ["arrival_seq"])
        seen_keys = batch.select(*MESSAGE_DEDUP_KEYS)
        if last_batch_id is not None:
            new_rows = new_rows.join(
                state.read(last_batch_id), MESSAGE_DEDUP_KEYS, "left_anti"
            )
            seen_keys = seen_keys.unionByName(state.read(last_batch_id))
        table.append(new_rows, checkpoint.change_id(batch_id))
        age_seconds = seconds_between(
            "publish_time", seen_keys.agg(F.max("publish_time")).scalar()
        )
        state.save(
            batch_id, seen_keys.filter(age_seconds <= retention_seconds).distinct()
        )

    return start_batches(messages, checkpoint, process_batch, interval)
