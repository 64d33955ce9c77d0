"""Remove repeated passages using a distributed, LCP-aware merge sort of suffixes.

Map tasks sort their suffixes and emit one front-coded run per bucket. Each bucket's reduce task
merges its runs with a loser tree, producing that part of the suffix array along with its longest
common prefix (LCP) lengths. Duplicates are derived from the LCPs, so matches are byte-exact and
never rely on hash equality. :mod:`tripfold.llm.suffix_runs` explains which suffixes need sorting.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfold.llm import arrays
from tripfold.llm.buckets import Buckets
from tripfold.llm.corpus import (
    deduplicate_by_doc_id,
    ensure_deterministic_order,
    select_texts,
)
from tripfold.llm.suffix_runs import (
    WindowParams,
    extract_anchored_suffixes,
    front_code,
    decode_runs,
    find_repeated_spans,
    sort_suffixes,
)
from tripfold.llm.tasks import (
    Batches,
    rows_to_batch,
    gathered,
    map_batches,
    iter_row_groups,
    iter_rows,
    slice_batches,
)
from tripfold.storage.scratch import MAX_BROADCAST_ROWS, materialise

_RUN_BYTES = 32 << 20
_MIN_HOT_ANCHOR_COUNT = 16

_CONTEXTS_SCHEMA = pa.schema({"anchor": pa.int64(), "context": pa.int64()})
_RUNS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "numbers": pa.binary(), "letters": pa.binary()}
)
_SPANS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)
_DEDUPLICATED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_suffixes: int = 250_000,
    planning_share: float = 0.01,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings are matched against the original input, may overlap, and never cross documents.
    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (UTF-8
    offsets, end exclusive) and the ``kept`` bytes, in which a removal may have split a multi-byte
    character. Null and empty texts have zero bytes, and texts shorter than ``min_bytes`` are
    unchanged. Null and duplicate ids are handled by
    :func:`~tripfold.llm.corpus.deduplicate_by_doc_id`.

    Each task merges about ``bucket_suffixes`` suffixes. ``planning_share`` is the fraction of
    documents sampled up front to choose the bucket count and detect phrases that would cause skew.
    Neither setting affects the result.
    """
    if not 2 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be from 2 to 1000")
    docs = ensure_deterministic_order(select_texts(deduplicate_by_doc_id(docs)))
    windows = WindowParams(min_bytes)
    buckets, hot_anchors = _plan_buckets(docs, windows, bucket_suffixes, planning_share)
    runs = map_batches(
        docs,
        partial(
            _build_sorted_runs, windows=windows, buckets=buckets, crowded=hot_anchors
        ),
        _RUNS_SCHEMA,
    )
    shuffled_runs = buckets.deliver(
        runs, partial(_rebucket_runs, windows=windows, buckets=buckets)
    )
    raw_spans = map_batches(
        shuffled_runs, partial(_merge_runs, windows=windows), _SPANS_SCHEMA
    )
    spans = materialise(_merge_overlapping_spans(raw_spans))
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    if spans.count() <= MAX_BROADCAST_ROWS:
        spans_by_doc = F.broadcast(spans_by_doc)
    docs_with_spans = docs.withColumn("text", F.col("text").cast("binary")).join(
        spans_by_doc, "doc_id", "left"
    )
    return map_batches(docs_with_spans, _remove_spans, _DEDUPLICATED_SCHEMA)


def _plan_buckets(
    docs: DataFrame, windows: WindowParams, bucket_suffixes: int, share: float
) -> tuple[Buckets, np.ndarray]:
    """Sample the documents to choose the bucket count and find hot anchors.

    A hot anchor would fill at least half a bucket, so there are at most two per bucket.
    """

    def hash_contexts(batches: Batches) -> Batches:
        for batch in batches:
            for records in extract_anchored_suffixes(
                batch, windows, np.empty(0, np.uint64)
            ):
                content = np.hstack((records["suffix"], records["before"]))
                offsets = np.arange(len(content) + 1) * content.shape[1]
                context_hashes = arrays.hash_spans(
                    content.ravel(), offsets[:-1], offsets[1:]
                )
                columns = [
                    records["bucket"].astype(np.int64),
                    context_hashes.view(np.int64),
                ]
                yield pa.record_batch(columns, schema=_CONTEXTS_SCHEMA)

    sampled_contexts = map_batches(
        docs.sample(share, seed=0), hash_contexts, _CONTEXTS_SCHEMA
    )
    anchor_counts = materialise(sampled_contexts.distinct().groupBy("anchor").count())
    total = anchor_counts.agg(F.sum("count")).first()[0] or 0
    buckets = Buckets.at_least(docs.sparkSession, total / share / bucket_suffixes)
    hot_anchors = anchor_counts.filter(
        F.col("count") >= max(_MIN_HOT_ANCHOR_COUNT, total / buckets.count / 2)
    )
    return buckets, np.array([row.anchor for row in hot_anchors.collect()], np.uint64)


def _build_sorted_runs(
    batches: Batches, windows: WindowParams, buckets: Buckets, crowded: np.ndarray
) -> Batches:
    blocks = (
        block
        for batch in batches
        for block in extract_anchored_suffixes(batch, windows, crowded)
    )
    for buffer in gathered(blocks, lambda block: block.nbytes, _RUN_BYTES):
        records = np.concatenate(buffer, dtype=windows.record)
        buffer.clear()
        records["bucket"], records["lane"] = buckets.first_hop(
            records["bucket"] % buckets.count
        )
        yield _encode_bucket_runs(records, buckets)


def _encode_bucket_runs(records: np.ndarray, buckets: Buckets) -> pa.RecordBatch:
    """Encode one front-coded run per bucket. Duplicates found by the sort are emitted as spans."""
    records, spans = sort_suffixes(records)
    rows = [
        (int(records["bucket"][start]), *front_code(records[start:stop]))
        for start, stop in pairwise(arrays.find_run_offsets(records["bucket"]))
    ]
    if spans.size:
        rows.append((int(spans.sum()) % buckets.count, arrays.pack(spans), None))
    return rows_to_batch(rows, _RUNS_SCHEMA)


def _group_spans_and_runs(
    batches: Batches,
) -> Iterator[tuple[int, list[bytes], list[tuple]]]:
    for bucket, rows in iter_row_groups(batches):
        payloads = [row[1:] for row in rows]
        spans = [
            packed for packed, compressed_text in payloads if compressed_text is None
        ]
        yield bucket, spans, [payload for payload in payloads if payload[1] is not None]


def _rebucket_runs(
    batches: Batches, windows: WindowParams, buckets: Buckets
) -> Batches:
    for current_bucket, spans, runs in _group_spans_and_runs(batches):
        yield rows_to_batch(
            [(current_bucket, packed, None) for packed in spans], _RUNS_SCHEMA
        )
        if runs:
            records = decode_runs(runs, windows)
            records["bucket"] = buckets.second_hop(current_bucket, records["lane"])
            yield _encode_bucket_runs(records, buckets)


def _merge_runs(batches: Batches, windows: WindowParams) -> Batches:
    for _, spans, runs in _group_spans_and_runs(batches):
        for packed in spans:
            yield pa.record_batch(list(arrays.unpack(packed, 3)), schema=_SPANS_SCHEMA)
        if runs:
            yield pa.record_batch(
                list(find_repeated_spans(runs, windows)), schema=_SPANS_SCHEMA
            )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn(
            "start_of_run",
            F.max(F.when(F.col("opens"), F.col("start"))).over(doc_window),
        )
        .groupBy("doc_id", F.col("start_of_run").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches, 4 << 20):
        rows = []
        for doc_id, text, removed_spans in iter_rows([batch]):
            removed_spans = removed_spans or []
            starts = [0, *(span["end"] for span in removed_spans)]
            ends = [*(span["start"] for span in removed_spans), len(text)]
            deduplicated_text = b"".join(
                text[start:end] for start, end in zip(starts, ends)
            )
            rows.append((doc_id, len(text), removed_spans, deduplicated_text))
        yield rows_to_batch(rows, _DEDUPLICATED_SCHEMA)
