"""Helpers for running this package's Python code inside Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripfold.llm.arrays import to_flat_bytes, chunk_by_size
from tripfold.storage.paths import HadoopPath
from tripfold.storage.scratch import new_scratch_dir

Batches = Iterator[pa.RecordBatch]

_contexts_with_library = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. Executors do not need the library installed."""

    def run(batches: Batches) -> Batches:
        yield from func(_release_memory_per_batch(batches))
        _release_memory()

    _ship_library(df.sparkSession)
    return df.mapInArrow(run, from_arrow_schema(schema))


def filter_by_text(
    df: DataFrame,
    text: Column,
    predicate: Callable[[pa.Array], np.ndarray],
    max_bytes: int,
) -> DataFrame:
    """Return the rows whose ``text`` satisfies ``predicate``. ``text`` must not be null.

    The predicate is evaluated on batches from :func:`slice_batches`. There is no shuffle, and the
    other columns stay in the JVM.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": column}) for column in columns)
        for batch in slice_batches(_release_memory_per_batch(batches), max_bytes):
            yield pa.array(predicate(batch["text"]))
        _release_memory()

    _ship_library(df.sparkSession)
    return df.where(F.arrow_udf(run, "boolean")(text))


def slice_batches(batches: Batches, max_bytes: int, column: str = "text") -> Batches:
    """Split batches to at most ``max_bytes`` of text each. An oversized text gets its own batch."""
    for batch in batches:
        _, offsets = to_flat_bytes(batch[column])
        for start, stop in chunk_by_size(np.diff(offsets), max_bytes):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def iter_row_groups(batches: Batches) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Group a partition's rows by the first column. The rows must be sorted by that column."""
    return groupby(iter_rows(batches), itemgetter(0))


def gathered[T](
    items: Iterable[T], get_size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Buffer items into lists, flushing each as soon as its total size reaches ``limit``."""
    buffer, buffer_size = [], 0
    for item in items:
        buffer.append(item)
        buffer_size += get_size(item)
        if buffer_size >= limit:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples of Python values to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _release_memory_per_batch(batches: Batches) -> Batches:
    for batch in batches:
        _release_memory()
        yield batch


def _release_memory() -> None:
    """Release unused memory. Workers outlive tasks, so each pool would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    # If imported from an archive, the library was shipped with --py-files and executors have it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        scratch_dir = HadoopPath(spark, new_scratch_dir(spark, "library"))
        archive_name = f"{scratch_dir.name}.zip"
        scratch_dir.put_bytes(archive_name, buffer.getvalue())
        sc.addPyFile((scratch_dir / archive_name).uri)
    _contexts_with_library.add(sc)
