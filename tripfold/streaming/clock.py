"""Publish-time watermark that drives session timeouts. All timestamps are epoch microseconds."""

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.times import MICROS_PER_SECOND
from tripfold.operators.sessions import RIDE_RULES, SessionRules
from tripfold.sources.broker import PARTITION, is_delivery

IDLE_SECONDS = 600


@dataclass(frozen=True)
class BatchFacts:
    """Micro-batch statistics: counts of ``deliveries`` and ride ``events``, and latest timestamps.

    ``published`` maps each partition with deliveries to its latest publish time. ``heartbeat`` is
    the latest heartbeat time. ``events_behind`` counts late events, published before the watermark.
    """

    deliveries: int
    events: int
    events_behind: int
    published: dict[str, int]
    heartbeat: int | None

    @classmethod
    def of(
        cls,
        batch_df: DataFrame,
        watermark: int | None = None,
        rules: SessionRules = RIDE_RULES,
    ) -> "BatchFacts":
        publish_time = F.unix_micros(rules.clock)
        by_partition = (
            batch_df.groupBy(PARTITION)
            if PARTITION in batch_df.columns
            else batch_df.groupBy()
        )
        stats = by_partition.agg(
            F.count_if(is_delivery()).alias("deliveries"),
            F.count(rules.key).alias("events"),
            F.count(F.when(publish_time < F.lit(watermark), F.col(rules.key))).alias(
                "behind"
            ),
            F.max(F.when(is_delivery(), publish_time)).alias("published"),
            F.max(F.when(~is_delivery(), publish_time)).alias("beat"),
        ).collect()
        active_stats = (row.asDict() for row in stats if row.deliveries)
        return cls(
            *(
                sum(row[name] for row in stats)
                for name in ("deliveries", "events", "behind")
            ),
            published={
                str(row.get(PARTITION, "")): row["published"] for row in active_stats
            },
            heartbeat=max(
                (row.beat for row in stats if row.beat is not None), default=None
            ),
        )


@dataclass(frozen=True)
class FeedClock:
    """A monotonic watermark: ``time`` is the publish time every active partition has reached.

    A partition with no new data holds back the watermark until it has been observed idle for the
    idle timeout. Once all partitions have timed out, heartbeats advance the watermark.
    """

    time: int | None = None
    published: dict[str, int] = field(default_factory=dict)
    silent_since: dict[str, int] = field(default_factory=dict)

    def after(self, stats: BatchFacts, idle_seconds: float) -> "FeedClock":
        """Return the updated clock after processing a micro-batch."""
        now = time.time_ns() // 1_000 if stats.heartbeat is None else stats.heartbeat
        publish_times = self.published | {
            name: max(latest, self.published.get(name, latest))
            for name, latest in stats.published.items()
        }
        # Before the first delivery, track the whole feed as a single idle partition.
        idle_partitions = (
            name for name in publish_times or [""] if name not in stats.published
        )
        idle_since = {
            name: self.silent_since.get(name, now) for name in idle_partitions
        }
        timeout_micros = idle_seconds * MICROS_PER_SECOND
        within_timeout = {
            name for name, since in idle_since.items() if now - since < timeout_micros
        }
        if active := within_timeout | stats.published.keys():
            watermark = min(
                (publish_times[name] for name in active & publish_times.keys()),
                default=None,
            )
        else:
            watermark = stats.heartbeat
        return FeedClock(self.time, publish_times, idle_since).at_least(watermark)

    def at_least(self, watermark: int | None) -> "FeedClock":
        """Return a clock advanced to ``watermark``, if that is later than its current time."""
        timestamps = (ts for ts in (self.time, watermark) if ts is not None)
        return FeedClock(
            max(timestamps, default=None), self.published, self.silent_since
        )
