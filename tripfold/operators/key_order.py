"""Per-key row ordering, with hot keys range-partitioned into slices to mitigate skew.

A window partitioned by ride sends all rows of a ride to one task, and unconfigured meters all send
the same ride id. :class:`KeyOrder` detects such hot keys by sampling and splits each into
contiguous ranges of its sort order. Operators then run their windows per slice and carry one small
row from each slice to the next. Slice boundaries affect only work distribution, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType

from tripfold.settings import get_min_hot_key_rows, get_shuffle_partitions
from tripfold.storage.scratch import materialise

SLICE_COLUMN = "_slice"
ROW_ID_COLUMN = "_serial"

# Slices are hash-partitioned, so several small ones per task balance the load better than one.
_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_SLICE = 32
_EXACT_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True, eq=False)
class KeyOrder:
    """Non-null ``keys``, the ascending ``order`` within each, and the hot keys' slice boundaries.

    ``only_hot`` indicates that the input is known to contain only hot keys.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    hot: Column | None = None
    cuts: Column | None = None
    cut_count: int = 0
    only_hot: bool = False

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        row_count: int | None = None,
    ) -> "KeyOrder":
        """Sample ``df`` and split every key that exceeds the target row count for one task.

        There are at most about four boundaries per shuffle partition, regardless of input size.
        Pass ``row_count`` if it is known, to avoid a count.
        """
        unsliced = cls(keys, order)
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        rows_per_task = max(
            row_count / get_shuffle_partitions(spark), get_min_hot_key_rows(spark)
        )
        if row_count <= 2 * rows_per_task:
            return unsliced

        boundaries_df = unsliced._cut_points(df, rows_per_task)
        json_column = F.to_json("point", _EXACT_TIMESTAMP_OPTIONS).alias("text")
        boundary_rows = boundaries_df.select(
            "point.key_hash", "rank", json_column, "name"
        ).collect()
        if not boundary_rows:
            return unsliced
        json_array = "[" + ",".join(row.text for row in sorted(boundary_rows)) + "]"
        boundaries = F.from_json(
            F.lit(json_array),
            ArrayType(boundaries_df.schema["point"].dataType),
            _EXACT_TIMESTAMP_OPTIONS,
        )
        is_hot = unsliced._name(df).isin(sorted({row.name for row in boundary_rows}))
        return cls(keys, order, is_hot, boundaries, len(boundary_rows))

    def by(self, *order: Column | str) -> "KeyOrder":
        """Reuse the slice boundaries for derived rows whose sort values are in other columns."""
        return replace(self, order=order)

    def regrouped(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "KeyOrder":
        """Plan an ordering for subgroups of the keys. A subgroup can be hot only if its key is."""
        return (
            KeyOrder.plan(df, keys, order)
            if self.has_hot_keys
            else KeyOrder(keys, order)
        )

    @property
    def has_hot_keys(self) -> bool:
        return self.cut_count > 0

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify a slice."""
        return [*self.keys, SLICE_COLUMN] if self.has_hot_keys else list(self.keys)

    @property
    def within_slice(self) -> WindowSpec:
        """A window over the rows of one slice; the rows must come from :meth:`sliced`."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """A window over the slices of one key; the rows must come from :meth:`per_hot_slice`."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def apart(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, "KeyOrder"], DataFrame],
        shuffle: bool = True,
    ) -> DataFrame:
        """Apply ``transform(df, order)`` to hot and non-hot keys separately and union the results.

        Only hot keys incur the slicing overhead. With ``shuffle``, non-hot keys are repartitioned
        first, so per-key windows and aggregations need no further shuffle. Null keys are dropped.
        """
        df = df.dropna(subset=list(self.keys))
        unsliced = KeyOrder(self.keys, self.order)
        if not self.has_hot_keys:
            return transform(df.repartition(*self.keys) if shuffle else df, unsliced)
        if self.only_hot:
            return transform(df, self)
        non_hot_df = unsliced.apart(df.filter(~self.hot), transform, shuffle)
        return non_hot_df.unionByName(
            transform(df.filter(self.hot), replace(self, only_hot=True))
        )

    def look_up(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join a lookup table with one row per key, without shuffling hot or null keys.

        Hot keys are fewer than slice boundaries, so their ``lookup_df`` rows are safe to broadcast.
        """
        keys = list(self.keys)
        is_hot_or_null = reduce(or_, map(F.isnull, keys), self._is_hot())
        broadcast_joined = df.filter(is_hot_or_null).join(
            F.broadcast(lookup_df.filter(self._is_hot())), keys, "left"
        )
        return (
            df.filter(~is_hot_or_null)
            .join(lookup_df, keys, "left")
            .unionByName(broadcast_joined)
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number: for a hot key, the number of boundaries before the row.

        The binary search is unrolled, which keeps it in Spark's generated code.
        """
        if not self.has_hot_keys:
            return df
        sort_key = F.col("_point")
        slice_index = F.col(SLICE_COLUMN)
        df = df.withColumns(
            {"_point": F.when(self._is_hot(), self._point()), SLICE_COLUMN: F.lit(0)}
        )
        for step in (1 << bit for bit in reversed(range(self.cut_count.bit_length()))):
            is_after_boundary = sort_key > F.get(self.cuts, slice_index + (step - 1))
            df = df.withColumn(
                SLICE_COLUMN, slice_index + F.when(is_after_boundary, step).otherwise(0)
            )
        return df.drop("_point")

    def per_hot_slice(self, sliced_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one aggregated row for each slice of each hot key."""
        return (
            sliced_df.filter(self._is_hot()).groupBy(*self.partition).agg(*aggregates)
        )

    def attach(self, sliced_df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left join the per-slice columns onto each row; they are null for non-hot keys.

        ``per_slice_df`` has at most two rows per slice boundary, so it is safe to broadcast.
        """
        return sliced_df.join(F.broadcast(per_slice_df), self.partition, "left").drop(
            SLICE_COLUMN
        )

    def _is_hot(self) -> Column:
        return self.hot if self.has_hot_keys else F.lit(False)

    def _name(self, df: DataFrame) -> Column:
        """Identify hot keys by value if possible, to allow predicate pushdown, or else by hash."""
        is_simple_type = isinstance(
            df.schema[self.keys[0]].dataType, StringType | IntegralType
        )
        return (
            F.col(self.keys[0])
            if is_simple_type and len(self.keys) == 1
            else F.xxhash64(*self.keys)
        )

    def _point(self) -> Column:
        """Build a row's global sort key. Keys with a hash collision just share their boundaries."""
        order = [
            F.col(column) if isinstance(column, str) else column
            for column in self.order
        ]
        return F.struct(
            F.xxhash64(*self.keys).alias("key_hash"),
            *(column.alias(f"order_{index}") for index, column in enumerate(order)),
        )

    def _cut_points(self, df: DataFrame, rows_per_task: float) -> DataFrame:
        rows_per_slice = max(rows_per_task / _SLICES_PER_TASK, 1)
        stride = min(_SAMPLED_ROWS_PER_SLICE, int(rows_per_slice))
        sample = df.sample(fraction=stride / rows_per_slice, seed=1).dropna(
            subset=list(self.keys)
        )
        key_window = Window.partitionBy("point.key_hash").orderBy("point")
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            sample.select(self._point().alias("point"), self._name(df).alias("name"))
            .withColumns(
                {
                    "rank": F.row_number().over(key_window),
                    "size": F.count("*").over(unbounded_window),
                }
            )
            .filter(
                (F.col("size") > stride * _SLICES_PER_TASK)
                & (F.col("rank") % stride == 0)
            )
        )


def nulls_last(*columns: str) -> list[Column]:
    """Return expressions that sort by ``columns`` ascending, with nulls last."""
    return [expr for name in columns for expr in (F.isnull(name), F.col(name))]


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``ROW_ID_COLUMN``. As the final sort column, it lets a boundary split ties.

    The result is materialised so that a task retry cannot assign different ids.
    """
    return materialise(df.withColumn(ROW_ID_COLUMN, F.monotonically_increasing_id()))
