"""Build sorted, front-coded suffix runs and merge them to find repeated spans.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its
minimizer (the k-gram with the smallest hash), so equal windows have their anchor at the same
offset. Sorting only the suffixes at anchors, about one in forty, is therefore enough to group all
equal windows. Each suffix is truncated at the end of its last window and stores its left context,
back to the start of its first window.

Byte values are stored incremented by one. UTF-8 never uses byte 255, so this frees zero for use as
a string terminator.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tripfold.llm import arrays
from tripfold.llm.loser_tree import merge_front_coded

_BLOCK_WINDOWS = 1 << 16
_POSITION_BITS = 20
_SIGN_BIT = np.int64(-(1 << 63))


@dataclass(frozen=True)
class WindowParams:
    """Parameters derived from the window length."""

    length: int

    @property
    def seed(self) -> int:
        """The k-gram length used to select minimizers."""
        return max(1, self.length // 5)

    @property
    def reach(self) -> int:
        """The maximum distance from a window's start to its anchor."""
        return self.length - self.seed

    @property
    def record(self) -> np.dtype:
        """The suffix record dtype, which sorts bytewise by bucket, content, doc and position."""
        return np.dtype(
            [
                ("bucket", ">u8"),
                ("suffix", "u1", (self.length + 1,)),
                ("before", "u1", (self.reach + 1,)),
                ("unsigned_doc", ">i8"),
                ("position", ">u4"),
                ("lane", ">u4"),
            ]
        )


def extract_anchored_suffixes(
    batch: pa.RecordBatch, windows: WindowParams, crowded: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield suffix records that cover every window exactly once; ``bucket`` is the anchor hash.

    ``crowded`` lists the hot anchors. A window with a hot anchor gets its own record, keyed by the
    hash of the full window. This avoids skew from a common phrase with many different continuations.
    """
    data, offsets = arrays.to_flat_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    for block_start in range(0, len(data) - windows.length + 1, _BLOCK_WINDOWS):
        block = data[
            block_start : block_start + _BLOCK_WINDOWS + windows.length - 1
        ] + np.uint8(1)
        minimizers = _compute_minimizers(block, windows)
        doc_indices = arrays.counts_to_segment_ids(
            np.diff(np.clip(offsets - block_start, 0, len(minimizers)))
        )
        within_doc = (
            np.arange(len(minimizers)) + (block_start + windows.length)
            <= offsets[1:][doc_indices]
        )
        run_offsets = arrays.find_run_offsets(minimizers, within_doc)
        first, last = (
            edge[within_doc[run_offsets[:-1]]]
            for edge in (run_offsets[:-1], run_offsets[1:] - 1)
        )
        bucket_keys = minimizers[first] >> _POSITION_BITS
        anchor = (minimizers[first] & ((1 << _POSITION_BITS) - 1)).astype(np.int64)
        if (is_hot := np.isin(bucket_keys, crowded)).any():
            hot_starts = arrays.concat_ranges(first[is_hot], (last - first + 1)[is_hot])
            window_hashes = arrays.hash_spans(
                block, hot_starts, hot_starts + windows.length
            )
            bucket_keys = np.concatenate((bucket_keys[~is_hot], window_hashes))
            first, last, anchor = (
                np.append(pos[~is_hot], hot_starts) for pos in (first, last, anchor)
            )

        records = np.zeros(len(anchor), windows.record)
        records["bucket"] = bucket_keys
        records["suffix"] = _extract_padded_strings(
            block, anchor, last + windows.length - anchor, windows.length
        )
        reversed_block = block[::-1]
        records["before"] = _extract_padded_strings(
            reversed_block, len(block) - anchor, anchor - first, windows.reach
        )
        records["unsigned_doc"] = doc_ids[doc_indices[first]] ^ _SIGN_BIT
        records["position"] = block_start + anchor - offsets[doc_indices[first]]
        if len(records):
            yield records


def sort_suffixes(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate records, keeping the earliest. Also return the duplicates' spans."""
    records = records[np.argsort(records.view(f"S{records.itemsize}"))]
    content = records.view(np.uint8).reshape(len(records), -1)
    content = content[:, : records.dtype.fields["unsigned_doc"][1]]
    is_duplicate = np.append(False, (content[1:] == content[:-1]).all(axis=1))
    duplicates = records[is_duplicate]
    spans = arrays.merge_spans(
        duplicates["unsigned_doc"] ^ _SIGN_BIT,
        duplicates["position"] - duplicates["before"].argmin(axis=1),
        duplicates["position"] + duplicates["suffix"].argmin(axis=1),
    )
    return records[~is_duplicate], spans


def front_code(run: np.ndarray) -> tuple[bytes, bytes]:
    """Encode sorted records as compressed metadata and text, omitting common prefixes."""
    suffixes = run["suffix"]
    left_contexts = run["before"]
    lcp = _common_prefix_lengths(suffixes)
    columns = np.arange(suffixes.shape[1], dtype=np.int16)
    tail_mask = _mask_through_terminator(suffixes) & (
        columns >= lcp.astype(np.int16)[:, None]
    )
    # Left contexts are stored reversed, but compress better in their original order.
    text_bytes = np.concatenate(
        (
            suffixes[tail_mask],
            left_contexts[_mask_through_terminator(left_contexts)][::-1],
        )
    )
    metadata = np.stack(
        (lcp, run["unsigned_doc"] ^ _SIGN_BIT, run["position"], run["lane"])
    )
    return arrays.pack(metadata), zstandard.compress(text_bytes, 3)


def decode_runs(runs: list[tuple[bytes, bytes]], windows: WindowParams) -> np.ndarray:
    """Decode runs produced by :func:`front_code` into records. ``bucket`` is not restored."""
    metadata, coded_suffixes, context_buffers = zip(*starmap(_unpack_run, runs))
    lcp, doc_ids, positions, lanes = np.hstack(metadata)
    records = np.zeros(len(lcp), windows.record)
    decoded = accumulate(
        chain(*coded_suffixes),
        lambda prev, entry: prev[: entry[0]] + entry[1],
        initial=b"",
    )
    suffixes = np.fromiter(decoded, f"S{windows.length + 1}")[1:]
    records["suffix"] = suffixes.view(np.uint8).reshape(len(records), -1)
    records["before"] = _extract_terminated_strings(
        b"".join(context_buffers), slice(None), windows.reach
    )
    records["unsigned_doc"], records["position"], records["lane"] = (
        doc_ids ^ _SIGN_BIT,
        positions,
        lanes,
    )
    return records


def find_repeated_spans(
    runs: list[tuple[bytes, bytes]], windows: WindowParams
) -> np.ndarray:
    """Merge front-coded runs; return doc_id, start and end of spans that repeat earlier windows."""
    metadata, coded_suffixes, context_buffers = zip(*starmap(_unpack_run, runs))
    run_ids, lcp = map(np.array, merge_front_coded(coded_suffixes))
    record_indices = np.empty(len(run_ids), np.int64)
    record_indices[np.argsort(run_ids, kind="stable")] = np.arange(len(run_ids))

    matches_previous = lcp >= windows.seed
    matches_adjacent = matches_previous | np.roll(matches_previous, -1)
    record_indices = record_indices[matches_adjacent]
    lcp = lcp[matches_adjacent]
    if not len(record_indices):
        return np.empty((3, 0), np.int64)
    _, doc_ids, positions, _ = np.hstack(metadata)[:, record_indices]
    left_contexts = _extract_terminated_strings(
        b"".join(context_buffers), record_indices, windows.reach
    )

    nearest, farthest = _find_repeated_windows(
        lcp, left_contexts, np.lexsort((positions, doc_ids)), windows
    )
    is_duplicate = farthest >= 0
    starts = positions - farthest
    ends = positions - nearest + windows.length
    return arrays.merge_spans(
        doc_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate]
    )


def _unpack_run(
    packed: bytes, letters: bytes
) -> tuple[np.ndarray, Iterator[tuple], bytes]:
    """Unpack a run into its metadata, front-coded suffixes and left contexts."""
    metadata = arrays.unpack(packed, 4)
    *tails, context_buffer = zstandard.decompress(letters).split(
        b"\0", metadata.shape[1]
    )
    return metadata, zip(metadata[0].tolist(), tails), context_buffer[::-1]


def _find_repeated_windows(
    lcp: np.ndarray,
    left_contexts: np.ndarray,
    corpus_order: np.ndarray,
    windows: WindowParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's min and max lookback to a repeated window's start, or -1 if none.

    Windows that start ``lookback`` bytes before two suffixes are equal if those bytes match and the
    suffixes' common prefix covers the remainder. Each condition partitions a sorted order into
    equivalence classes, which avoids pairwise comparisons.
    """
    count = len(lcp)
    context_order = np.argsort(left_contexts.view(f"S{left_contexts.shape[1]}").ravel())
    context_lcp = _common_prefix_lengths(left_contexts[context_order])
    context_rank = np.argsort(context_order)
    max_lookback = left_contexts.argmin(axis=1)[corpus_order]
    min_lookback = windows.length - np.maximum(lcp, np.append(lcp[1:], 0))[corpus_order]
    nearest = np.full(count, -1)
    farthest = np.full(count, -1)
    for lookback in range(windows.reach + 1):
        candidates = corpus_order[
            (min_lookback <= lookback) & (lookback <= max_lookback)
        ]
        right_class = np.cumsum(lcp < windows.length - lookback)[candidates]
        left_class = np.cumsum(context_lcp < lookback)[context_rank[candidates]]
        duplicates = candidates[
            pd.Series(right_class * (count + 1) + left_class).duplicated().to_numpy()
        ]
        nearest[duplicates[farthest[duplicates] < 0]] = lookback
        farthest[duplicates] = lookback
    return nearest, farthest


def _compute_minimizers(block: np.ndarray, windows: WindowParams) -> np.ndarray:
    """Return each window's leftmost minimizer: hash in the high bits, position in the low bits."""
    uint64_words = arrays.sliding_uint64(block)
    count = len(block) - windows.seed + 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, windows.seed, 8):
        seed_mask = arrays.LOW_BYTE_MASKS[min(8, windows.seed - offset)]
        hashes ^= hashes >> 29
        hashes += uint64_words[offset : offset + count] & seed_mask
        hashes *= arrays.GOLDEN_RATIO_64
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        count, dtype=np.uint64
    )
    covered = 1
    while covered <= windows.reach:
        step = min(covered, windows.reach + 1 - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return minimizers


def _extract_padded_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> np.ndarray:
    """Return one row per string, right-padded with at least one zero."""
    padded = np.concatenate((data, np.zeros(max_length + 1, np.uint8)))
    rows = sliding_window_view(padded, max_length + 1)[starts]
    rows *= (
        np.arange(max_length + 1, dtype=np.int16) < lengths.astype(np.int16)[:, None]
    )
    return rows


def _extract_terminated_strings(
    buffer: bytes, indices: np.ndarray | slice, max_length: int
) -> np.ndarray:
    data = np.frombuffer(buffer, np.uint8)
    ends = np.flatnonzero(data == 0)
    starts = np.append(0, ends[:-1] + 1)
    return _extract_padded_strings(
        data, starts[indices], (ends - starts)[indices], max_length
    )


def _mask_through_terminator(strings: np.ndarray) -> np.ndarray:
    """Return a mask selecting each row's string, including its zero terminator."""
    mask = np.ones(strings.shape, bool)
    mask[:, 1:] = strings[:, :-1] != 0
    return mask


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    is_mismatch_or_end = (strings[1:] != strings[:-1]) | (strings[1:] == 0)
    return np.append(0, is_mismatch_or_end.argmax(axis=1))
