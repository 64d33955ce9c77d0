"""Candidate generation for a Jaccard similarity join, using prefix, length and position filters.

Shingles are ordered from rare to common. Two sets that meet the threshold have their first few
shared shingles within short prefixes, so only prefixes are indexed. Each posting list is split into
blocks by set size, and each block is sorted by position. A probe skips blocks whose size cannot
match, and stops scanning a block at the first position after which too few shingles remain.

A candidate pairs a document with a *family*, not with another document. A family is the group of
sets with the same minimum hash over their shingles of near-median frequency. Near-duplicates
usually share a family, so they produce only a few candidates per document. Grouping by family only
batches the work and causes no false negatives.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm import arrays
from tripfold.llm.buckets import Buckets
from tripfold.llm.corpus import ensure_deterministic_order
from tripfold.llm.shingles import (
    SLICE_BYTES,
    ShingleStats,
    get_frequency_levels,
    build_shingle_sets,
    sort_segments,
)
from tripfold.llm.tasks import (
    Batches,
    rows_to_batch,
    gathered,
    map_batches,
    iter_row_groups,
    slice_batches,
)

# Prefixes are extended, and a candidate must match in one more posting list per extra shingle. The
# fixed part prunes sets that only share a phrase, the proportional part those that share a passage.
_MIN_WITNESSES = 4
_SURPLUS = Fraction(1, 4)
_ENTRIES_PER_BUCKET = 500_000
_HASH_BITS = 58
_HASH_MASK = (1 << _HASH_BITS) - 1

# Row indices of the entry matrix. Entries with a _PROBES value of 0 are index-only replicas.
_TOKEN, _SIZE, _POSITION, _FAMILY, _DOC, _PROBES, _LANE = _FIELDS = range(7)

_PACKED_SCHEMA = pa.schema({"bucket": pa.int32(), "entries": pa.binary()})
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "size", "position", "family", "witnesses", "partner"), pa.int64()
    )
)


def find_candidates(
    docs: DataFrame, stats: ShingleStats, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``family`` for each candidate ``partner`` family.

    If two sets meet the threshold, each has the other's family as a partner. ``oddness`` is the
    fraction of the set that precedes its first hit; it is lowest for the most typical member.
    """
    spark = docs.sparkSession
    docs = ensure_deterministic_order(docs)
    indexed_fraction = (1 - threshold) * (1 + _SURPLUS)
    estimated_entries = (
        stats.total * indexed_fraction + _MIN_WITNESSES * stats.sizes.count()
    )
    buckets = Buckets.at_least(spark, estimated_entries / _ENTRIES_PER_BUCKET)
    max_list_size = max(64, math.ceil(estimated_entries / buckets.count / 2))
    levels = spark.sparkContext.broadcast(stats.levels)

    def build_index(batches: Batches) -> Batches:
        prefixes = (
            _build_prefix_entries(batch, levels.value, width, threshold)
            for batch in slice_batches(batches, SLICE_BYTES)
        )
        for buffer in gathered(
            prefixes, lambda entries: entries.shape[1], _ENTRIES_PER_BUCKET
        ):
            entries, bucket = _assign_buckets(
                np.hstack(buffer), buckets.count, max_list_size
            )
            buffer.clear()
            destination, entries[_LANE] = buckets.first_hop(bucket)
            yield _pack_buckets(entries, destination)

    def forward_entries(batches: Batches) -> Batches:
        for current_bucket, entries in _unpack_buckets(batches):
            yield _pack_buckets(
                entries, buckets.second_hop(current_bucket, entries[_LANE])
            )

    def probe_index(batches: Batches) -> Batches:
        for _, entries in _unpack_buckets(batches):
            yield from _probe_posting_lists(entries, threshold)

    hits = map_batches(
        buckets.deliver(
            map_batches(docs, build_index, _PACKED_SCHEMA), forward_entries
        ),
        probe_index,
        _HITS_SCHEMA,
    )
    return (
        hits.groupBy("doc_id", "size", "family", "witnesses", "partner")
        .agg(
            F.count("*").alias("n"),
            (F.min("position") / F.col("size")).alias("oddness"),
        )
        .filter("n >= witnesses")
        .drop("n", "witnesses")
    )


def _build_prefix_entries(
    batch: pa.RecordBatch, levels: np.ndarray, width: int, threshold: Fraction
) -> np.ndarray:
    hashes, offsets = build_shingle_sets(batch["text"], width)
    tokens = get_frequency_levels(hashes, levels).astype(np.int64) << _HASH_BITS
    tokens |= (hashes >> (64 - _HASH_BITS)).view(np.int64)
    sort_segments(tokens, offsets)
    non_empty = np.diff(offsets) > 0
    doc_id = batch["doc_id"].to_numpy()[non_empty]
    start = offsets[:-1][non_empty]
    size = np.diff(offsets)[non_empty]

    level = tokens >> _HASH_BITS
    near_median = np.abs(level - np.repeat(level[start + size // 2], size)) <= 1
    min_hash = np.minimum.reduceat(
        np.where(near_median, tokens & _HASH_MASK, _HASH_MASK), start
    )
    family = min_hash & 0x7FFFFFFF

    lengths = np.minimum(
        size,
        size
        - _ceil_fraction(size, threshold)
        + _required_prefix_overlap(size, threshold),
    )
    doc_idx = arrays.counts_to_segment_ids(lengths)
    position = arrays.concat_ranges(0, lengths)
    token = tokens[start[doc_idx] + position]
    is_probe = np.ones_like(token)
    lane = np.zeros_like(token)
    return np.stack(
        (
            token,
            size[doc_idx],
            position,
            family[doc_idx],
            doc_id[doc_idx],
            is_probe,
            lane,
        )
    )


def _assign_buckets(
    entries: np.ndarray, buckets: int, max_list_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries, including replicas, and their bucket ids.

    Long posting lists are sharded, and their earliest entries are replicated to every shard.
    """
    n_shards = np.clip(
        (1 << (entries[_TOKEN] >> _HASH_BITS)) // max_list_size, 1, buckets
    )
    shard = arrays.mix64(entries[_DOC].view(np.uint64)).view(np.int64) % n_shards
    sharded_idx = np.flatnonzero(n_shards > 1)
    earliest_idx = sharded_idx[_select_earliest_entries(entries[:, sharded_idx])]
    source_idx = np.repeat(earliest_idx, n_shards[earliest_idx] - 1)
    replicas = entries[:, source_idx]
    replicas[_PROBES] = 0
    replica_shard = (
        shard[source_idx] + arrays.concat_ranges(1, n_shards[earliest_idx] - 1)
    ) % n_shards[source_idx]

    entries = np.hstack((entries, replicas))
    return (
        entries,
        (entries[_TOKEN] % buckets + np.append(shard, replica_shard)) % buckets,
    )


def _pack_buckets(entries: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    rows = [
        (int(bucket[order[start]]), arrays.pack(entries[:, order[start:stop]]))
        for start, stop in pairwise(arrays.find_run_offsets(bucket[order]))
    ]
    return rows_to_batch(rows, _PACKED_SCHEMA)


def _unpack_buckets(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bucket's entries. Every sender emits replicas, so only the earliest are kept."""
    for bucket, rows in iter_row_groups(batches):
        chunks = (arrays.unpack(packed, len(_FIELDS)) for _, packed in rows)
        entries = np.empty((len(_FIELDS), 0), np.int64)
        for buffer in gathered(
            chunks, lambda chunk: chunk.shape[1], _ENTRIES_PER_BUCKET
        ):
            entries = np.hstack((entries, *buffer))
            buffer.clear()
            keep_mask = entries[_PROBES] == 1
            replica_idx = np.flatnonzero(~keep_mask)
            keep_mask[
                replica_idx[_select_earliest_entries(entries[:, replica_idx])]
            ] = True
            entries = entries[:, keep_mask]
        yield bucket, entries


def _select_earliest_entries(entries: np.ndarray) -> np.ndarray:
    """Return the indices of the two earliest entries per posting list, size and family.

    Two are needed because one of them may be the probe itself.
    """
    group_keys = entries[[_FAMILY, _SIZE, _LANE, _TOKEN]]
    order = np.lexsort((entries[_POSITION], *group_keys))
    group_offsets = arrays.find_run_offsets(*group_keys[:, order])
    return order[
        arrays.concat_ranges(group_offsets[:-1], np.minimum(np.diff(group_offsets), 2))
    ]


def _probe_posting_lists(entries: np.ndarray, threshold: Fraction) -> Batches:
    """Pair each probe with the families in its list that pass the length and position filters."""
    _, list_ids, lengths = np.unique(
        entries[_TOKEN], return_inverse=True, return_counts=True
    )
    entries[_TOKEN] = list_ids
    entries = entries[:, lengths[list_ids] > 1]
    index = entries[:, _select_earliest_entries(entries)]
    index = index[:, np.lexsort(index[[_POSITION, _SIZE, _TOKEN]])]
    block_offsets = arrays.find_run_offsets(index[_TOKEN], index[_SIZE])
    block_set_size = index[_SIZE, block_offsets[:-1]]
    block_key = index[_TOKEN, block_offsets[:-1]] << 32 | block_set_size
    entry_key = (
        arrays.counts_to_segment_ids(np.diff(block_offsets)) << 32 | index[_POSITION]
    )

    token, size, position, family, doc_id = entries[:_PROBES, entries[_PROBES] == 1]
    min_size = _ceil_fraction(size, threshold)
    max_size = np.minimum(
        size * threshold.denominator // threshold.numerator, 0xFFFFFFFF
    )
    min_hits = np.minimum(_required_prefix_overlap(min_size, threshold), min_size)
    start_block = np.searchsorted(block_key, token << 32 | min_size)
    stop_block = np.searchsorted(block_key, token << 32 | max_size, "right")
    for probe, block in _expand_ranges(start_block, stop_block):
        min_overlap = _ceil_fraction(
            size[probe] + block_set_size[block], threshold / (1 + threshold)
        )
        min_remaining = min_overlap - (min_hits[probe] - 1)
        can_match = size[probe] - position[probe] >= min_remaining
        probe = probe[can_match]
        block = block[can_match]
        min_remaining = min_remaining[can_match]
        max_position = block_set_size[block] - min_remaining
        stop_entry = np.searchsorted(entry_key, block << 32 | max_position, "right")
        for pair_idx, entry in _expand_ranges(block_offsets[block], stop_entry):
            is_other_doc = doc_id[probe[pair_idx]] != index[_DOC, entry]
            hits = np.unique(
                probe[pair_idx[is_other_doc]] << 32
                | index[_FAMILY, entry[is_other_doc]]
            )
            columns = [
                column[hits >> 32]
                for column in (doc_id, size, position, family, min_hits)
            ]
            yield pa.record_batch([*columns, hits & 0xFFFFFFFF], schema=_HITS_SCHEMA)


def _required_prefix_overlap(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many shingles a set's prefix must share with any matching set."""
    max_unmatched = size - _ceil_fraction(size, threshold)
    return _MIN_WITNESSES + max_unmatched * _SURPLUS.numerator // _SURPLUS.denominator


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index i with every value in ``[starts[i], stops[i])``, in bounded chunks."""
    counts = stops - starts
    for low, high in arrays.chunk_by_size(counts, _ENTRIES_PER_BUCKET):
        chunk_counts = counts[low:high]
        yield low + arrays.counts_to_segment_ids(chunk_counts), arrays.concat_ranges(
            starts[low:high], chunk_counts
        )


def _ceil_fraction(count: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-count * share.numerator // share.denominator)
