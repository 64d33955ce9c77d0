"""Vectorised operations on the flat buffers of Arrow columns.

``offsets`` always means n + 1 ascending positions that split a flat array into n contiguous segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and value offsets for a string or binary column without nulls."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = column.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    count = column.offset + len(column) + 1
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if is_large_type else np.int32, count
    )[column.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of any flat numeric array as a binary column without copying the data."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of total size at most ``limit``. An oversized item gets its own range."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def merge_spans(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per key.

    Returns an array with three rows: key, start and end. End positions must be below 2**32.
    """
    order = np.lexsort((start, key))
    key = key[order]
    start = start[order]
    end = end[order]
    key_offset = np.cumsum(is_run_start(key)) << 32
    running_max_end = np.maximum.accumulate(key_offset + end)
    is_span_start = np.ones(len(key), bool)
    is_span_start[1:] = (key_offset + start)[1:] > running_max_end[:-1]
    return np.stack(
        (
            key[is_span_start],
            start[is_span_start],
            (running_max_end - key_offset)[np.roll(is_span_start, -1)],
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    salts = (lengths + (seed << 32)).astype(np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + salts
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        block_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        blocks = (
            windows[starts[span_ids] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        blocks = mix64(
            mix64(blocks)
            + hashes[span_ids]
            + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] = np.add.reduceat(
            blocks, counts_to_offsets(block_counts)[:-1]
        )
    return hashes


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of whitespace-delimited words, and each text's offsets into them."""
    is_word_byte = ~is_ascii_whitespace(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def pack(values: np.ndarray) -> bytes:
    """Compress rows of integers, byte-shuffling them first so that zero bytes compress well."""
    rows = np.ascontiguousarray(np.atleast_2d(values), "<i8")
    byte_planes = rows.view(np.uint8).reshape(*rows.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, num_rows: int) -> np.ndarray:
    """Decompress the output of :func:`pack` into ``num_rows`` rows of integers."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        num_rows, 8, -1
    )
    return np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view("<i8")[..., 0]
