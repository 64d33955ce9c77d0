"""File-based feeds: Parquet directories streamed in arrival order, and JSON Lines exports."""

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripfold.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from tripfold.settings import (
    get_max_batch_rows,
    get_replay_batches,
    get_shuffle_partitions,
)
from tripfold.storage.paths import HadoopPath
from tripfold.storage.scratch import temporary_workspace

_MIN_ROWS_PER_FILE = 8_000
_TARGET_ROWS_PER_FILE = 1_000_000

# By default Spark silently skips new files whose mtime is over a week older than the newest file's.
_MAX_FILE_AGE = "365000d"

# Some file systems store modification times with only one-second precision.
_MTIME_DELAY_SECONDS = 1.1

# One file per range partition. Files are read once, so dictionary encoding is not worth its cost.
_FEED_WRITE_OPTIONS = {"maxRecordsPerFile": "0", "parquet.enable.dictionary": "false"}

# Spark's default JSON timestamp format has only millisecond precision.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_JSON_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Create a stream reader that picks up every unprocessed file, regardless of its age."""
    return spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)


def publish(deliveries: DataFrame, folder: str, batches: int) -> int:
    """Append stored deliveries to a feed directory so that a stream reads them in arrival order.

    Rows are range-partitioned by arrival order, one file per range, into ``batches`` micro-batches,
    or more if a batch would exceed the row limit. Returns the number of files per batch.
    """
    spark = deliveries.sparkSession
    row_count = deliveries.count()
    batches = max(batches, math.ceil(row_count / get_max_batch_rows(spark)))
    files_per_batch = _estimate_file_count(spark, row_count / batches)
    feed_dir = HadoopPath(spark, folder)
    staging_dir = feed_dir.new_draft()
    partitioned_df = deliveries.repartitionByRange(
        batches * files_per_batch, *ARRIVAL_ORDER
    )
    partitioned_df.write.options(**_FEED_WRITE_OPTIONS).parquet(str(staging_dir))
    names = sorted(staging_dir.names(), key=lambda name: int(name.split("-")[1]))
    last_mtime = 0
    for batch in batched(names, files_per_batch):
        last_mtime = _move_files_to_feed(
            [staging_dir / name for name in batch], feed_dir, after=last_mtime
        )
    staging_dir.discard()
    return files_per_batch


def stream_feed(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in a feed directory, oldest first."""
    # Spark caches file listings. Caching whole batches preserves the published batch boundaries.
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxCachedFiles": 10 * files_per_batch,
    }
    return create_file_stream_reader(spark, schema).options(**limits).parquet(folder)


@contextmanager
def replay(deliveries: DataFrame, batches: int | None = None) -> Iterator[DataFrame]:
    """Replay stored deliveries as a stream in arrival order, regardless of their storage order.

    The stream reads a temporary sorted copy, which is deleted when the context exits.
    """
    spark = deliveries.sparkSession
    with temporary_workspace(spark, "feed") as folder:
        files_per_batch = publish(
            deliveries, folder, batches or get_replay_batches(spark)
        )
        yield stream_feed(spark, folder, deliveries.schema, files_per_batch)


def write_messages_jsonl(messages: DataFrame, folder: str) -> None:
    """Write messages as JSON Lines, one delivery per line."""
    messages.select(*MESSAGE_SCHEMA.names).write.options(
        **_JSON_TIMESTAMP_OPTIONS
    ).json(folder)


def read_messages_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines messages. A malformed line fails the read; a malformed payload does not."""
    return spark.read.schema(MESSAGE_SCHEMA).options(**_JSON_READ_OPTIONS).json(folder)


def stream_messages_jsonl(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream messages from JSON Lines files, which must be added in arrival order."""
    reader = create_file_stream_reader(spark, MESSAGE_SCHEMA).options(
        **_JSON_READ_OPTIONS
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).json(folder)


def _move_files_to_feed(
    files: list[HadoopPath], feed_dir: HadoopPath, after: int
) -> int:
    """Move a batch's files into the feed with mtimes later than ``after``; return the last mtime.

    Spark orders files by mtime. Object stores ignore an explicit mtime and use the time of the
    move, so the move is delayed there. Raises ``OSError`` if neither approach orders the files.
    """
    if not _set_modification_times(files, after):
        time.sleep(_MTIME_DELAY_SECONDS)
        _set_modification_times(files, after)
    for file in files:
        file.move_to(feed_dir / file.name)
    if (feed_dir / files[0].name).modified() <= after:
        raise OSError(f"the file times in {feed_dir} cannot be put in arrival order")
    return (feed_dir / files[-1].name).modified()


def _set_modification_times(files: list[HadoopPath], after: int) -> bool:
    """Set increasing mtimes on the files and return whether the file system applied them."""
    first_mtime = max(after + 1, time.time_ns() // 1_000_000)
    for mtime, file in enumerate(files, first_mtime):
        file.set_modified(mtime)
    return files[0].modified() == first_mtime


def _estimate_file_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of files to write, capped at the shuffle partition count.

    Aims for the target file size, but uses smaller files if cores would otherwise be idle.
    """
    parallelism = min(
        row_count / _MIN_ROWS_PER_FILE, spark.sparkContext.defaultParallelism
    )
    file_count = math.ceil(max(parallelism, row_count / _TARGET_ROWS_PER_FILE, 1))
    return min(file_count, get_shuffle_partitions(spark))
