"""A merge-on-read table with one row per key, whose upsert cost is independent of its size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripfold.storage.day_table import DayPartitionedTable


class MergeOnReadTable:
    """Appends each update to ``backing_table`` and merges the rows for each key at read time.

    ``merge_fn`` must reduce any mix of raw and previously merged rows to one row per key. Run
    :meth:`compact` periodically to limit the number of unmerged rows.
    """

    def __init__(
        self,
        backing_table: DayPartitionedTable,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.parts, self._merge = backing_table, merge_fn

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        return self._merge(self.parts.read())

    def upsert(self, updates: DataFrame, change_id: str) -> None:
        """Upsert ``updates`` into the table, unless ``change_id`` is already committed."""
        self.parts.append(self._merge(updates), change_id)

    def compact(self) -> None:
        """Rewrite the table as one row per key, including rows left by previous runs.

        Must not run concurrently with upserts from other jobs.
        """
        current_df = self.parts.read()
        self.parts.replace(current_df, self._merge(current_df))
