"""Build word shingle sets and estimate each shingle's document frequency."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripfold.llm import arrays
from tripfold.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    iter_row_groups,
    slice_batches,
)
from tripfold.storage.scratch import materialise

SLICE_BYTES = 1 << 19

_NUM_COUNTERS = 1 << 22
_NUM_COUNTER_PARTITIONS = 256
_MIN_EXCESS_COUNT = 8

_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "part": pa.int32(),
        "counts": pa.binary(),
    }
)
_COUNTER_SUMS_SCHEMA = pa.schema({"part": pa.int32(), "counts": pa.binary()})


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the offsets of the sets.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle; a text with no words yields none.
    """
    data, offsets = arrays.to_flat_bytes(pc.ascii_lower(texts))
    starts, ends, word_offsets = arrays.find_word_spans(data, offsets)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that shingles never cross texts and short texts still fill one shingle.
    padded_offsets = arrays.counts_to_offsets(n_words + width - 1)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[arrays.concat_ranges(padded_offsets[:-1], n_words)] = arrays.hash_spans(
        data, starts, ends
    )
    hashes = word_hashes[: padded_offsets[-1]]
    for step in range(1, width):
        hashes = (hashes ^ hashes >> 32) * arrays.GOLDEN_RATIO_64 + word_hashes[
            step : step + padded_offsets[-1]
        ]
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]

    offsets = arrays.counts_to_offsets(counts)
    sort_segments(hashes, offsets)
    is_distinct = arrays.is_run_start(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], arrays.counts_to_offsets(is_distinct)[offsets]


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each segment of ``values`` in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


@dataclass(frozen=True)
class ShingleStats:
    """Shingle statistics collected in a single pass over the corpus.

    ``sizes`` has each document's ``n_shingles``, and ``total`` is their sum. ``levels`` is a
    fixed-size lookup table for :func:`get_frequency_levels`.
    """

    sizes: DataFrame
    total: int
    levels: np.ndarray


def compute_shingle_stats(docs: DataFrame, width: int) -> ShingleStats:
    """Estimate shingle document frequencies using a fixed number of hashed counters."""
    stats = materialise(
        map_batches(docs, partial(_count_shingles, width=width), _SHINGLE_STATS_SCHEMA)
    )
    partial_counts = stats.filter("part IS NOT NULL").select("part", "counts")
    sums = map_batches(
        partial_counts.repartition("part").sortWithinPartitions("part"),
        _sum_counters,
        _COUNTER_SUMS_SCHEMA,
    )
    counts = np.zeros(
        (_NUM_COUNTER_PARTITIONS, _NUM_COUNTERS // _NUM_COUNTER_PARTITIONS), np.int64
    )
    for partition_id, packed in sums.collect():
        counts[partition_id] = arrays.unpack(packed, 1)[0]

    q1, median, q3 = np.percentile(counts[0], (25, 50, 75))
    frequent_indices = np.flatnonzero(
        counts > median + max(_MIN_EXCESS_COUNT, 3 * (q3 - q1))
    )
    levels = np.zeros(_NUM_COUNTERS, np.uint8)
    levels[frequent_indices] = np.minimum(
        np.log2(counts.ravel()[frequent_indices] - median), 31
    )
    sizes = stats.filter("part IS NULL").select("doc_id", "n_shingles")
    return ShingleStats(sizes, int(counts.sum()), levels)


def get_frequency_levels(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return each shingle's approximate log2 document frequency, or 0 if within the noise floor."""
    return levels[_counter_index(hashes)]


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)


def _count_shingles(batches: Batches, width: int) -> Batches:
    counts = np.zeros(_NUM_COUNTERS, np.uint32)
    for batch in slice_batches(batches, SLICE_BYTES):
        hashes, offsets = build_shingle_sets(batch["text"], width)
        np.add.at(counts, _counter_index(hashes), np.uint32(1))
        null_columns = [
            pa.nulls(batch.num_rows, field.type) for field in _COUNTER_SUMS_SCHEMA
        ]
        yield pa.record_batch(
            [batch["doc_id"], pa.array(np.diff(offsets)), *null_columns],
            schema=_SHINGLE_STATS_SCHEMA,
        )
    partitions = enumerate(counts.reshape(_NUM_COUNTER_PARTITIONS, -1))
    yield rows_to_batch(
        [
            (None, None, i, arrays.pack(counters))
            for i, counters in partitions
            if counters.any()
        ],
        _SHINGLE_STATS_SCHEMA,
    )


def _sum_counters(batches: Batches) -> Batches:
    for partition_id, rows in iter_row_groups(batches):
        total = sum(arrays.unpack(packed, 1) for _, packed in rows)
        yield rows_to_batch([(partition_id, arrays.pack(total))], _COUNTER_SUMS_SCHEMA)
