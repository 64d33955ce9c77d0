"""A plain Parquet table partitioned by UTC day, with idempotent writes."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tripfold.functions.times import utc_day
from tripfold.schemas import (
    EVENT_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    SUMMARY_SCHEMA,
    record,
)
from tripfold.storage.catalog import TABLE_PREFIX, CatalogTable
from tripfold.storage.changes import FileCommit, CommitLog
from tripfold.storage.paths import HadoopPath

# ISO strings are also accepted, since a faulty clock can produce a year outside Python's range.
Day = date | str


class DayPartitionedTable:
    """A Parquet table partitioned by the ``day`` column, the UTC date of the ``time`` column.

    ``location`` is a directory, or ``table:`` followed by a catalog table name. The table is
    created if absent. Concurrent appends are safe, but only one job at a time may replace or
    update rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        time: str,
        day: str,
    ):
        self.spark = spark
        self.schema = schema
        self.time = time
        self.day = day
        self._stored_schema = record(schema, **{day: DateType()})
        self._entry = None
        if location.startswith(TABLE_PREFIX):
            table_name = location.removeprefix(TABLE_PREFIX)
            self._entry = CatalogTable(spark, table_name, self._stored_schema, day)
        self.root = HadoopPath(spark, self._entry.folder() if self._entry else location)
        self.root.make_folder()
        self._notes = CommitLog(self.root, self._announce)
        self._notes.finish_pending()
        self._check_existing_files()

    def days(self) -> list[date]:
        """Return the dates of the table's existing partitions."""
        return [
            date.fromisoformat(_parse_partition_day(partition))
            for partition in self.root.names()
        ]

    def days_of(self, df: DataFrame) -> list[Day]:
        """Return the distinct partition dates of the rows in ``df``."""
        days_df = df.select(utc_day(self.time).alias("day")).distinct()
        return sorted(
            day for (day,) in days_df.select(F.col("day").cast("string")).collect()
        )

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the table with its partition column, pruning the file listing to ``days`` if set."""
        self._notes.finish_pending()
        if days is None:
            return self.spark.read.schema(self._stored_schema).parquet(str(self.root))
        return self._read_paths(
            sorted(self._folders(days).intersection(self.root.names()))
        )

    def read_added_by(self, *change_ids: str) -> DataFrame:
        """Read the files added by the given commits. The files must not have been replaced."""
        commits = map(self._notes.applied, change_ids)
        return self._read_paths([file for commit in commits for file in commit.add])

    def details_of(self, change_id: str) -> dict | None:
        """Return a commit's metadata, or ``None`` if it has not been applied."""
        return (
            None if self._is_new(change_id) else self._notes.applied(change_id).details
        )

    def append(
        self, df: DataFrame, change_id: str | None = None, metadata: dict | None = None
    ) -> str:
        """Append ``df`` unless ``change_id`` is already committed, and return the change ID."""
        change_id = change_id or uuid.uuid4().hex
        if self._is_new(change_id):
            self._write(change_id, df, lambda partitions: [], metadata)
        return change_id

    def replace_days(
        self, df: DataFrame, days: Iterable[Day] = (), read: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, plus those in ``days``, with ``df``.

        Only the input files of ``read`` are removed, so rows appended since that read are kept.
        If ``read`` is omitted or reads another table, this table's current files are used.
        """
        existing_files, requested_partitions = self._files_behind(read), self._folders(
            days
        )
        if not existing_files and (read is None or read.inputFiles()):
            existing_files = self._files_behind(self.read())
        elif not existing_files and self.root.names() and not read.isEmpty():
            raise ValueError(
                f"a cached or copied read cannot tell what to replace in {self.root}"
            )

        def get_files_to_retire(written_partitions: list[str]) -> list[str]:
            partitions = requested_partitions.union(written_partitions)
            return [
                file for file in existing_files if file.partition("/")[0] in partitions
            ]

        self._write(uuid.uuid4().hex, df, get_files_to_retire)

    def replace(self, read: DataFrame, df: DataFrame) -> str:
        """Replace all input files of ``read`` with ``df``, and return the change ID."""
        change_id = uuid.uuid4().hex
        existing_files = self._files_behind(read)
        self._write(change_id, df, lambda partitions: existing_files)
        return change_id

    def _is_new(self, change_id: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", change_id):
            raise ValueError(
                f"{change_id!r} cannot name a change: use letters, digits and dashes"
            )
        self._notes.finish_pending()
        return self._notes.applied(change_id) is None

    def _write(
        self,
        change_id: str,
        df: DataFrame,
        get_files_to_retire: Callable[[list[str]], list[str]],
        metadata: dict | None = None,
    ) -> None:
        """Commit ``df``. ``get_files_to_retire`` maps the written partitions to files to remove."""
        staging_dir = self.root.new_draft()
        output_df = self._conform(df).withColumn(self.day, utc_day(self.time))
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        output_df.hint("rebalance", self.day).write.partitionBy(self.day).parquet(
            str(staging_dir)
        )
        partitions = staging_dir.names()
        commit = FileCommit(
            staging_dir.name,
            list(_list_files(staging_dir, partitions)),
            get_files_to_retire(partitions),
            metadata or {},
        )
        self._notes.commit(change_id, commit)
        staging_dir.discard()

    def _announce(self, commit: FileCommit) -> None:
        if self._entry:
            self._entry.announce({_parse_partition_day(file) for file in commit.add})

    def _conform(self, df: DataFrame) -> DataFrame:
        self._check_columns(df.schema, "the new rows")
        return df.select(*self.schema.names)

    def _check_existing_files(self) -> None:
        partitions = self.root.names()
        if not all(partition.startswith(f"{self.day}=") for partition in partitions):
            raise ValueError(f"{self.root} is not partitioned by {self.day}")
        if file := next(_list_files(self.root, partitions), None):
            file_schema = self.spark.read.parquet(str(self.root / file)).schema
            self._check_columns(file_schema, "the stored files")

    def _check_columns(self, schema: StructType, label: str) -> None:
        actual = {field.simpleString() for field in schema}
        missing = [
            f.simpleString() for f in self.schema if f.simpleString() not in actual
        ]
        if missing:
            raise ValueError(
                f"{label} of {self.root} lack the columns {', '.join(missing)}"
            )

    def _folders(self, days: Iterable[Day]) -> set[str]:
        return {f"{self.day}={day}" for day in days}

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", str(self.root)
        )
        return reader.parquet(*(f"{self.root}/{path}" for path in paths))

    def _files_behind(self, read: DataFrame | None) -> list[str]:
        """Return the relative paths of this table's files listed when ``read`` was created."""
        self._notes.finish_pending()
        uri_parts = (
            uri.rsplit("/", 2) for uri in ([] if read is None else read.inputFiles())
        )
        table_uri = _normalize_uri(self.root.uri)
        return [
            unquote(f"{day}/{name}")
            for root, day, name in uri_parts
            if _normalize_uri(root) == table_uri
        ]


def open_summaries(
    spark: SparkSession, location: str, schema: StructType = SUMMARY_SCHEMA
) -> DayPartitionedTable:
    """Open a table of session summaries, partitioned by session end date."""
    return DayPartitionedTable(
        spark, location, schema, time="session_end_time", day="session_date"
    )


def open_archive(
    spark: SparkSession, location: str, schema: StructType = EVENT_SCHEMA
) -> DayPartitionedTable:
    """Open a table of raw events, partitioned by event date."""
    return DayPartitionedTable(
        spark, location, schema, time="event_time", day="event_date"
    )


def open_deliveries(
    spark: SparkSession, location: str, schema: StructType
) -> DayPartitionedTable:
    """Open a table of messages or delivered events, partitioned by publish date."""
    return DayPartitionedTable(
        spark, location, schema, time="publish_time", day="publish_date"
    )


def open_quarantine(spark: SparkSession, location: str) -> DayPartitionedTable:
    """Open a table of rejected messages and their rejection reasons."""
    return open_deliveries(spark, location, QUARANTINED_MESSAGE_SCHEMA)


def _list_files(root: HadoopPath, partitions: Iterable[str]) -> Iterator[str]:
    return (
        f"{partition}/{name}"
        for partition in sorted(partitions)
        for name in (root / partition).names()
    )


def _normalize_uri(uri: str) -> tuple[str, str, str]:
    """Return the scheme, authority and decoded path, so that equivalent URIs compare equal."""
    parts = urlsplit(uri)
    return parts.scheme, parts.netloc, unquote(parts.path)


def _parse_partition_day(relative_path: str) -> str:
    return relative_path.partition("/")[0].partition("=")[2]
