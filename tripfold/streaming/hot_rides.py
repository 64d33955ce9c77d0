"""Detect hot ride ids (heavy hitters) in a stream using a fixed number of counters.

This is the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries",
2012). Add a batch's counts to the ``k`` counters, subtract the ``k + 1``-th largest count from
each, and keep the positive ones. A counter never overestimates, and underestimates by at most
``1 / (k + 1)`` of the total event count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfold.functions.numbers import total
from tripfold.storage.checkpoints import Checkpoint
from tripfold.streaming.batches import start_batches

_SUMMARY_SCHEMA = (
    "counters array<struct<events:bigint,ride_id:string>>, total_events bigint"
)


class HotRideMonitor:
    """Reports every ride id with at least ``share`` of all events, and none below 3/4 of that."""

    def __init__(self, checkpoint: Checkpoint, share: float = 0.01):
        self._checkpoint, self._share = checkpoint, share
        self.counter_limit = math.ceil(4 / share)

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start monitoring an event stream. Events may arrive in any order."""
        ride_ids = events.select("ride_id").filter(F.col("ride_id").isNotNull())
        return start_batches(ride_ids, self._checkpoint, self._take_batch, interval)

    def summary(self) -> DataFrame:
        """Return the full state: one row with the counters and the exact total event count."""
        batch_id = self._checkpoint.state.latest()
        if batch_id is None:
            return self._checkpoint.spark.createDataFrame([], _SUMMARY_SCHEMA).limit(0)
        return self._checkpoint.state.read(batch_id)

    def hot_rides(self) -> DataFrame:
        """Return the hot ride ids so far, with their estimated event counts."""
        min_share = self._share - 1 / (self.counter_limit + 1)
        return (
            self.summary()
            .select(F.inline("counters"), "total_events")
            .filter(F.col("events") >= F.col("total_events") * min_share)
            .select(
                "ride_id", F.col("events").alias("estimated_events"), "total_events"
            )
        )

    def _take_batch(self, ride_ids: DataFrame, batch_id: int) -> None:
        if self._checkpoint.state.is_done(batch_id):
            return
        state = self.summary()
        top_counters = (
            state.select(F.inline("counters"))
            .unionByName(ride_ids.withColumn("events", F.lit(1)))
            .groupBy("ride_id")
            .agg(F.sum("events").alias("events"))
            .orderBy(F.desc("events"), "ride_id")
            .limit(self.counter_limit + 1)
            .select(F.struct("events", "ride_id").alias("counter"))
            .agg(F.sort_array(F.collect_list("counter"), asc=False).alias("top"))
        )
        decrement = F.coalesce(F.get("top", self.counter_limit)["events"], F.lit(0))
        decremented = F.transform(
            "top", lambda x: x.withField("events", x["events"] - decrement)
        )
        new_state = top_counters.select(
            F.filter(decremented, lambda x: x["events"] > 0).alias("counters"),
            (state.agg(total("total_events")).scalar() + ride_ids.count()).alias(
                "total_events"
            ),
        )
        self._checkpoint.state.save(batch_id, new_state)
