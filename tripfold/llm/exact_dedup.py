"""Exact deduplication using Grace hash aggregation.

Hashes are only used to assign a text to a task, spill file and hash table slot. Equality is
always checked byte by byte, so hash collisions cannot produce false duplicates.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, starmap

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripfold.llm.corpus import (
    deduplicate_by_doc_id,
    ensure_deterministic_order,
    select_texts,
    exclude_documents,
)
from tripfold.llm.tasks import Batches, rows_to_batch, gathered, map_batches, iter_rows
from tripfold.storage.paths import HadoopPath
from tripfold.storage.scratch import new_scratch_dir

TABLE_BYTES = 64 << 20

_BLANKS = b" \t\n\v\f\r"
_FAN_OUT = 16
_BATCH_BYTES = 4 << 20
# Estimated Python memory overhead per group (excluding its content) and per member.
_GROUP_BYTES, _MEMBER_BYTES = 320, 40

_COPIES = pa.schema(
    {
        "content": pa.binary(),
        "n_chars": pa.int64(),
        "keep_id": pa.int64(),
        "size": pa.int64(),
        "members": pa.list_(pa.int64()),
    }
)
_VERDICTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "leader_id": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.string(),
    }
)


def find_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the text without whitespace. Each group keeps the document with the longest
    original text, breaking ties by smallest id. Null, empty and blank texts form one group. Null
    and duplicate ids are handled by :func:`~tripfold.llm.corpus.deduplicate_by_doc_id`.

    Each task holds about ``table_bytes`` of distinct texts in memory, or a single larger text, and
    spills the rest to the shared checkpoint directory. Map-side aggregation emits one
    representative per local group, so a very large group is never shuffled to a single task.
    """
    return _find_exact_duplicates(deduplicate_by_doc_id(docs), table_bytes)


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all input columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, _find_exact_duplicates(docs, table_bytes).filter("NOT kept")
    )


def _find_exact_duplicates(docs: DataFrame, table_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    docs = ensure_deterministic_order(select_texts(docs))
    spill_folder = HadoopPath(spark, new_scratch_dir(spark, "spill")).uri
    local_groups = map_batches(
        docs, partial(_select_local_representatives, limit=table_bytes), _COPIES
    )
    partition_key = F.when(F.col("content").isNull(), F.col("keep_id")).otherwise(
        F.xxhash64("content")
    )
    assignments = map_batches(
        local_groups.repartition(partition_key),
        partial(_resolve_representatives, limit=table_bytes, spill_folder=spill_folder),
        _VERDICTS,
    )
    keep_id, group_size, text_sha256 = (
        F.max(name).over(Window.partitionBy("leader_id")).alias(name)
        for name in ("keep_id", "group_size", "text_sha256")
    )
    is_kept = (F.col("doc_id") == keep_id).alias("kept")
    return assignments.select("doc_id", keep_id, group_size, is_kept, text_sha256)


@dataclass(slots=True)
class Copies:
    """A group of ``size`` documents with identical content. ``keep_id`` is its representative."""

    content: bytes
    n_chars: int
    keep_id: int
    size: int
    members: list[int]

    def absorb(self, other: "Copies") -> None:
        if (-other.n_chars, other.keep_id) < (-self.n_chars, self.keep_id):
            self.n_chars, self.keep_id = other.n_chars, other.keep_id
        self.size += other.size
        self.members += other.members

    def weight(self) -> int:
        return len(self.content) + _GROUP_BYTES + _MEMBER_BYTES * len(self.members)

    def row(self) -> tuple:
        return self.content, self.n_chars, self.keep_id, self.size, self.members


class ContentHashTable:
    """An open-addressing hash table with linear probing and a maximum load factor of 0.5."""

    def __init__(self):
        self._slots: list[Copies | None] = [None] * 64
        self.count = 0
        self.weight = 0

    def __iter__(self) -> Iterator[Copies]:
        return filter(None, self._slots)

    def add(self, copies: Copies) -> None:
        slot = self._find(copies.content)
        if existing := self._slots[slot]:
            existing.absorb(copies)
            self.weight += _MEMBER_BYTES * len(copies.members)
            return
        self._slots[slot] = copies
        self.count += 1
        self.weight += copies.weight()
        if 2 * self.count > len(self._slots):
            entries, self._slots = list(self), [None] * (4 * len(self._slots))
            for entry in entries:
                self._slots[self._find(entry.content)] = entry

    def drain(self) -> Iterator[Copies]:
        """Remove and yield each entry, so that memory can be freed incrementally."""
        for slot, entry in enumerate(self._slots):
            if entry:
                self._slots[slot] = None
                yield entry
        self.count = self.weight = 0

    def _find(self, content: bytes) -> int:
        slots = self._slots
        slot = xxh3_64_intdigest(content) % len(slots)
        while slots[slot] and slots[slot].content != content:
            slot = (slot + 1) % len(slots)
        return slot


class GraceHashTable(ExitStack):
    """A hash table that merges records by content, using about ``limit`` bytes of memory.

    When the limit is exceeded, records are hash-partitioned into spill files. Each file is then
    aggregated recursively, with a different hash seed at each depth. A single distinct key never
    triggers a spill, so the recursion terminates. Exiting the ``with`` block deletes the files.
    """

    def __init__(self, limit: int, spill_folder: str, depth: int = 1):
        super().__init__()
        self._limit = limit
        self._spill_folder = spill_folder
        self._depth = depth
        self._table = ContentHashTable()
        self._writers: dict[str, pa.RecordBatchStreamWriter] = {}
        self._writing = ExitStack()

    def add(self, record: Copies) -> None:
        self._table.add(record)
        if self._table.weight > self._limit and self._table.count > 1:
            self._spill()

    def groups(self) -> Iterator[Copies]:
        """Yield one merged record per distinct content. No records can be added afterwards."""
        if not self._writers:
            yield from self._table.drain()
            return
        self._spill()
        self._writing.close()
        fs, _ = self._own_folder
        for path in self._writers:
            with GraceHashTable(
                self._limit, self._spill_folder, self._depth + 1
            ) as bucket_table:
                with fs.open_input_stream(path, "zstd") as stream:
                    for row in iter_rows(pa.ipc.open_stream(stream)):
                        bucket_table.add(Copies(*row))
                yield from bucket_table.groups()

    @cached_property
    def _own_folder(self) -> tuple[FileSystem, str]:
        """Create a unique spill directory, so that task attempts never share a file."""
        fs, folder = FileSystem.from_uri(f"{self._spill_folder}/{uuid.uuid4().hex}")
        fs.create_dir(folder)
        self.callback(fs.delete_dir, folder)
        self.enter_context(self._writing)
        return fs, folder

    def _spill(self) -> None:
        fs, folder = self._own_folder
        for records in gathered(self._table.drain(), Copies.weight, _BATCH_BYTES):
            buckets = defaultdict(list)
            for record in records:
                bucket = xxh3_64_intdigest(record.content, self._depth) % _FAN_OUT
                buckets[f"{folder}/{bucket}"].append(record.row())
            for path, rows in buckets.items():
                if path not in self._writers:
                    stream = self._writing.enter_context(
                        fs.open_output_stream(path, "zstd")
                    )
                    writer = pa.ipc.new_stream(stream, _COPIES)
                    self._writers[path] = self._writing.enter_context(writer)
                self._writers[path].write_batch(rows_to_batch(rows, _COPIES))


def _select_local_representatives(batches: Batches, limit: int) -> Batches:
    """Pre-aggregate duplicates on the map side.

    Each local group yields one row with its content and representative. Any other members are
    listed in a second row with null content.
    """

    def iter_local_groups() -> Iterator[Copies]:
        table = ContentHashTable()
        for doc_id, text in iter_rows(batches):
            content = text.encode().translate(None, _BLANKS)
            table.add(Copies(content, len(text), doc_id, 1, [doc_id]))
            if table.weight > limit:
                yield from table.drain()
        yield from table.drain()

    for groups in gathered(iter_local_groups(), Copies.weight, _BATCH_BYTES):
        rows = []
        for group in groups:
            representative_id = group.keep_id
            rows.append(
                (
                    group.content,
                    group.n_chars,
                    representative_id,
                    group.size,
                    [representative_id],
                )
            )
            if duplicate_ids := [
                member for member in group.members if member != representative_id
            ]:
                rows.append((None, None, representative_id, None, duplicate_ids))
        yield rows_to_batch(rows, _COPIES)


def _resolve_representatives(
    batches: Batches, limit: int, spill_folder: str
) -> Batches:
    """Assign each local representative to its global duplicate group.

    Other members pass through with only their representative's id, as ``leader_id``.
    """

    def iter_assignments() -> Iterator[tuple]:
        with GraceHashTable(limit, spill_folder) as table:
            for record in starmap(Copies, iter_rows(batches)):
                if record.content is None:
                    yield from (
                        (doc_id, record.keep_id, None, None, None)
                        for doc_id in record.members
                    )
                else:
                    table.add(record)
            for group in table.groups():
                digest = hashlib.sha256(group.content).hexdigest()
                yield from (
                    (doc_id, doc_id, group.keep_id, group.size, digest)
                    for doc_id in group.members
                )

    for rows in batched(iter_assignments(), 10_000):
        yield rows_to_batch(rows, _VERDICTS)
