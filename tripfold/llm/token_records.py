"""Store token ids as length-delimited, checksummed records, with an index for shuffled reads.

A folder holds shards in ascending order of ``doc_id``. All numbers are little-endian.

``shard-N.records``
    For each document: the payload length (8 bytes), the masked CRC-32 of that length (4), the
    payload, and its masked CRC-32 (4). The payload holds the token ids, each ``id_bytes`` wide.
``shard-N.index``
    For each record: its ``doc_id``, file offset and token count (8 bytes each).
``manifest.json``
    ``id_bytes``, and each shard with its counts and the CRC-32 of its index. It is written last
    and marks the folder complete.
"""

import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripfold.llm import arrays
from tripfold.llm.buckets import repartition_by_bucket
from tripfold.llm.corpus import deduplicate_by_doc_id, select_texts
from tripfold.llm.tasks import (
    Batches,
    rows_to_batch,
    gathered,
    map_batches,
    iter_row_groups,
    iter_rows,
    slice_batches,
)
from tripfold.llm.token_ids import (
    ID_LIST_TYPE,
    WordEncodingCache,
    build_id_column,
    id_column_type,
    flatten_id_lists,
    is_punctuation_after_letter,
)
from tripfold.settings import get_shuffle_partitions
from tripfold.storage.paths import HadoopPath

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])

_MANIFEST = "manifest.json"
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD_BYTES = _LENGTH.size + _CHECKSUM.size
# The standard CRC masking constant in record log formats.
_MASK_DELTA = 0xA282EAD8
_SLICE_BYTES = 2 << 20
_READ_BYTES = 8 << 20
# A delimiter that rarely occurs in text.
_SEPARATOR = " \x01 "

_PAYLOADS = pa.schema(
    {"bucket": pa.int32(), "doc_id": pa.int64(), "payload": pa.binary()}
)
_SHARDS = pa.schema(
    {
        "name": pa.string(),
        "n_records": pa.int64(),
        "n_tokens": pa.int64(),
        "index_crc": pa.int64(),
    }
)


class CorruptRecordError(ValueError):
    """A record does not match its checksums, its index or the manifest."""


class TextEncoder:
    """Encode text with a ``tokenizers`` vocabulary file, without adding special tokens.

    ``by_word`` encodes each distinct word only once, which is several times faster. It is correct
    only for a tokenizer that drops whitespace and never merges tokens across it or between a
    letter and a punctuation mark.
    """

    def __init__(self, path: str, by_word: bool = False):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self._memory = WordEncodingCache() if by_word else None

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        if not self._memory:
            return flatten_id_lists(
                self._encode_each(column.to_pylist()), np.arange(len(column) + 1)
            )
        data, offsets = arrays.to_flat_bytes(column)
        is_whitespace = arrays.is_ascii_whitespace(data)
        is_word_start = np.roll(is_whitespace, 1) | is_punctuation_after_letter(data)
        offsets = offsets - np.searchsorted(np.flatnonzero(is_whitespace), offsets)
        return self._memory.encode(
            data[~is_whitespace],
            offsets,
            is_word_start[~is_whitespace],
            self._encode_words,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: list[str]) -> pa.Array:
        # Encode one text at a time, or the library would use more cores than the task was given.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array([encode([text])[0].ids for text in texts], ID_LIST_TYPE)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode the words as one text, at half the cost, unless one collides with the separator."""
        encoded = self._encode_each([_SEPARATOR, _SEPARATOR.join([*words, ""])])
        separator_ids, ids = (id_list.values.to_numpy() for id_list in encoded)
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            return self._encode_each(words)
        return build_id_column(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def write_token_records(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Encode the documents, append ``end_id`` to each, and write them to the new ``folder``.

    A null or empty text produces a record with only the end id; an empty table produces a manifest
    without shards. Null and duplicate ids are resolved by
    :func:`~tripfold.llm.corpus.deduplicate_by_doc_id`.

    Writes up to ``shards`` shards with roughly equal document counts, by default one per shuffle
    partition. Tasks write to hidden temporary files first, so task retries are safe. The
    folder must be on a file system that both Spark and ``pyarrow.fs`` can access.
    """
    spark = docs.sparkSession
    docs = select_texts(deduplicate_by_doc_id(docs))
    target = HadoopPath(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    boundaries = _compute_shard_boundaries(
        docs, shards or get_shuffle_partitions(spark)
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def serialise(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            payloads = arrays.to_binary_column(ids, offsets + np.arange(len(offsets)))
            shard_ids = pa.array(
                np.searchsorted(boundaries, batch["doc_id"].to_numpy()), pa.int32()
            )
            yield pa.record_batch(
                [shard_ids, batch["doc_id"], payloads], schema=_PAYLOADS
            )

    payloads = repartition_by_bucket(
        map_batches(docs, serialise, _PAYLOADS), len(boundaries) + 1
    )
    shard_metadata = map_batches(
        payloads.sortWithinPartitions("bucket", "doc_id"),
        partial(_write_shards, folder=target.uri, id_bytes=id_bytes),
        _SHARDS,
    )
    manifest_entries = [shard.asDict() for shard in sorted(shard_metadata.collect())]
    target.put_text(
        _MANIFEST, json.dumps({"id_bytes": id_bytes, "shards": manifest_entries})
    )


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` of every record.

    ``start`` is the token count of all preceding documents. With a ``shuffle_seed``, the shards
    and each shard's records are read in a reproducible random order. The ids are a list, or
    ``packed`` as little-endian unsigned 32-bit integers. A checksum mismatch fails the job.
    """
    source = HadoopPath(spark, folder)
    uri = source.uri
    manifest = json.loads((source / _MANIFEST).read_text())
    shards = manifest["shards"]
    id_bytes = manifest["id_bytes"]
    shard_offsets = arrays.counts_to_offsets(
        [shard["n_tokens"] for shard in shards]
    ).tolist()
    read_plan = spark.sparkContext.broadcast(
        [
            (shards[i], shard_offsets[i])
            for i in _get_read_order(len(shards), shuffle_seed)
        ]
    )
    int_fields = dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64())
    schema = pa.schema(int_fields | {"token_ids": id_column_type(packed)})

    def read_shards(batches: Batches) -> Batches:
        for (plan_index,) in iter_rows(batches):
            shard, shard_offset = read_plan.value[plan_index]
            seed = None if shuffle_seed is None else (shuffle_seed, plan_index + 1)
            records = read_shard(uri, shard, id_bytes, seed)
            for chunk in gathered(records, lambda record: len(record[2]) + 50, 1 << 20):
                doc_ids, starts, ids = zip(*chunk)
                sizes = np.array([len(id_list) for id_list in ids])
                token_ids = build_id_column(
                    np.concatenate(ids), arrays.counts_to_offsets(sizes), packed
                )
                columns = [
                    np.array(doc_ids),
                    shard_offset + np.array(starts),
                    sizes,
                    token_ids,
                ]
                yield pa.record_batch(columns, schema=schema)

    return map_batches(
        spark.range(0, len(shards), 1, max(1, len(shards))), read_shards, schema
    )


def read_shard(
    folder: str, shard: dict, id_bytes: int, seed: object = None
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each record's ``doc_id``, token offset within the shard, and token ids.

    ``shard`` is a manifest entry. Every read may be a request to a remote store. Sequential reads
    fetch megabytes of records at a time; shuffled reads (with a ``seed``) fetch one record.
    """
    fs, path = FileSystem.from_uri(f"{folder}/{shard['name']}")
    with fs.open_input_file(f"{path}.index") as file:
        index_bytes = file.read()
    if zlib.crc32(index_bytes) != shard["index_crc"]:
        raise CorruptRecordError(
            f"the index of {path} does not agree with the manifest"
        )
    index = np.frombuffer(index_bytes, INDEX_ENTRY)
    starts = arrays.counts_to_offsets(index["n_tokens"])
    sizes = _HEAD_BYTES + index["n_tokens"] * id_bytes + _CHECKSUM.size
    if seed is None:
        read_ranges = arrays.chunk_by_size(sizes, _READ_BYTES)
    else:
        read_ranges = ((i, i + 1) for i in _get_read_order(len(index), seed))
    with fs.open_input_file(f"{path}.records") as file:
        for first, end in read_ranges:
            buffer = io.BytesIO(
                file.read_at(sizes[first:end].sum(), index["offset"][first])
            )
            for i in range(first, end):
                doc_id, offset, _ = index[i].item()
                record = buffer.read(sizes[i])
                payload = record[_HEAD_BYTES : -_CHECKSUM.size]
                if frame_record(payload) != record:
                    raise CorruptRecordError(
                        f"the record at byte {offset} of {path}.records is damaged"
                    )
                yield doc_id, starts[i], np.frombuffer(payload, f"<u{id_bytes}")


def frame_record(payload: bytes) -> bytes:
    """Frame the payload with its length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def _masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset because a CRC is weak on data with embedded CRCs."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _compute_shard_boundaries(docs: DataFrame, shards: int) -> np.ndarray:
    """Return the highest ``doc_id`` of each shard except the last. Only the id column is read."""
    if shards < 2:
        return np.empty(0, np.int64)
    quantiles = F.lit(np.arange(1, shards) / shards)
    boundaries = docs.agg(
        F.percentile_approx("doc_id", quantiles, max(10_000, 4 * shards))
    ).first()[0]
    return np.unique(np.array(boundaries or [], np.int64))


def _write_shards(batches: Batches, folder: str, id_bytes: int) -> Batches:
    for shard_id, rows in iter_row_groups(batches):
        name = f"shard-{shard_id:08d}"
        offset = n_records = n_tokens = index_crc = 0
        with (
            _atomic_write(folder, f"{name}.index") as index_file,
            _atomic_write(folder, f"{name}.records") as records_file,
        ):
            for _, doc_id, payload in rows:
                count = len(payload) // id_bytes
                entry = np.array((doc_id, offset, count), INDEX_ENTRY).tobytes()
                index_file.write(entry)
                index_crc = zlib.crc32(entry, index_crc)
                offset += records_file.write(frame_record(payload))
                n_records, n_tokens = n_records + 1, n_tokens + count
        yield rows_to_batch([(name, n_records, n_tokens, index_crc)], _SHARDS)


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a hidden temporary file, renamed to ``name`` on success and deleted on failure."""
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    try:
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            yield stream
        fs.move(temp_path, f"{path}/{name}")
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def _get_read_order(count: int, seed: object) -> Iterable[int]:
    return (
        range(count) if seed is None else np.random.default_rng(seed).permutation(count)
    )
