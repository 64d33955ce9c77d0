"""Shuffle packed arrays into buckets that each fit in a task's memory."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripfold.llm.tasks import Batches, map_batches
from tripfold.settings import get_shuffle_partitions

MAX_FAN_OUT = 5_000

_MAX_TASKS = 20_000


def repartition_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Spread ``bucket`` values (0 to ``buckets`` - 1) evenly over partitions and sort within each."""
    num_partitions = min(
        buckets, max(_MAX_TASKS, get_shuffle_partitions(df.sparkSession))
    )
    return df.repartitionById(num_partitions, "bucket").sortWithinPartitions("bucket")


@dataclass(frozen=True)
class Buckets:
    """A shuffle layout of ``count`` buckets in groups of ``lanes``.

    Each map task packs its records into one block per destination. With a very high fan-out,
    blocks would shrink to single records, so the shuffle runs in two stages instead. Records go
    first to an intermediate bucket in the target group, which repacks them and forwards them to
    their final bucket. A lane is a bucket's index within its group.
    """

    count: int
    lanes: int

    @classmethod
    def at_least(cls, spark: SparkSession, needed: float) -> "Buckets":
        count = max(math.ceil(needed), get_shuffle_partitions(spark))
        lanes = 1 if count <= MAX_FAN_OUT else math.isqrt(count)
        return cls(math.ceil(count / lanes) * lanes, lanes)

    def first_hop(self, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intermediate bucket and target lane for each of a map task's records."""
        lane = bucket % self.lanes
        # Varies across map tasks, but is deterministic across task retries.
        intermediate_lane = bucket.sum() % self.lanes
        return bucket - lane + intermediate_lane, lane

    def second_hop(self, intermediate_bucket: int, lane: np.ndarray) -> np.ndarray:
        """Return the final bucket of each record in ``intermediate_bucket``."""
        return (
            intermediate_bucket
            - intermediate_bucket % self.lanes
            + lane.astype(np.int64)
        )

    def deliver(
        self, blocks: DataFrame, repack: Callable[[Batches], Batches]
    ) -> DataFrame:
        """Shuffle blocks to their final buckets. ``repack`` regroups them for the second stage."""
        shuffled = repartition_by_bucket(blocks, self.count)
        if self.lanes == 1:
            return shuffled
        return repartition_by_bucket(
            map_batches(shuffled, repack, to_arrow_schema(blocks.schema)), self.count
        )
