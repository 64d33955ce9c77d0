"""Spark configuration keys and accessors used by the library."""

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_HOT_KEY_ROWS = "spark.tripfold.minHotKeyRows"
REPLAY_BATCHES = "spark.tripfold.replayBatches"
MAX_BATCH_ROWS = "spark.tripfold.maxBatchRows"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get(SHUFFLE_PARTITIONS))


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the hot-key row threshold, up to which splitting a key costs more than it saves."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS, "250000"))


def get_replay_batches(spark: SparkSession) -> int:
    """Return the minimum number of micro-batches used to replay a stored feed."""
    return int(spark.conf.get(REPLAY_BATCHES, "3"))


def get_max_batch_rows(spark: SparkSession) -> int:
    """Return the approximate row limit per micro-batch for replay and broker sources."""
    return int(spark.conf.get(MAX_BATCH_ROWS, "50000000"))
