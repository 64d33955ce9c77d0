"""Detect benchmark contamination in documents using approximate substring matching.

To match an item with at most k edits, it is split into k + 1 seeds, at least one of which must
match exactly. Seeds are found with an Aho-Corasick automaton, and the text around each hit is
verified in two stages with Myers' bit-parallel edit distance. By the same pigeonhole argument, some
window of g adjacent seeds matches with fewer than g edits. A window fits in one machine word, so
that check is vectorised across hits; only the few that pass are verified against the full item.

Short items would produce false positives with an edit or inside a longer word, so they require
exact, whole-word matches.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm import arrays
from tripfold.llm.corpus import (
    deduplicate_by_doc_id,
    select_texts,
    sanitize_text,
    exclude_documents,
)
from tripfold.llm.tasks import (
    Batches,
    rows_to_batch,
    filter_by_text,
    map_batches,
    slice_batches,
)

MIN_CHARS = 20
BLOCK_CHARS = 2_000_000

_WORD_BITS = 63
_WINDOW_PIECES = 3
# The window filter hashes characters into this many classes. Collisions can cause false positives,
# but never false negatives.
_CLASSES = 64
_HIT_BATCH_SIZE = 16_384
_SLICE_BYTES = 1 << 20
# Inclusive code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x109F),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x3000, 0x312F),  # Iteration marks, kana, Bopomofo
    (0x31A0, 0xA4CF),  # Han, Yi
    (0xF900, 0xFAFF),  # Han variants
    (0xFF66, 0xFF9F),  # Half-width kana
    (0x20000, 0x3FFFF),  # Rare Han
)

_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    Both sides are preprocessed with :func:`normalise`. An item matches if a substring of the
    document is within ``floor(error_rate * item length)`` edits of it. Returns ``doc_id``,
    ``item_id``, the minimum edit ``distance``, and ``similarity`` (1 - distance / item length).
    Items shorter than ``min_chars`` require an exact, whole-word match; in scripts without spaces,
    such as Chinese, a word may end at any character. Null texts and items with no alphanumeric
    characters never match. Ids are passed through unchanged: nulls stay null, and duplicate rows
    produce duplicate matches.

    Items are broadcast in blocks of about ``block_chars`` characters. The documents are scanned
    once per block and are never shuffled.
    """
    return _match_blocks(
        docs, _broadcast_blocks(items, error_rate, min_chars, block_chars)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = MIN_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`, preserving all columns.

    If the items fit in one block, texts are scanned once with no shuffle, regardless of how many
    are dropped. Null and duplicate ids are handled by
    :func:`~tripfold.llm.corpus.deduplicate_by_doc_id`.
    """
    docs = deduplicate_by_doc_id(docs)
    first_block, *other_blocks = _broadcast_blocks(
        items, error_rate, min_chars, block_chars
    )

    def is_clean(column: pa.Array) -> np.ndarray:
        clean_mask = np.ones(len(column), bool)
        clean_mask[
            [row for row, *_ in first_block.value.search(column.to_pylist())]
        ] = False
        return clean_mask

    # A task holds one block at a time, so each additional block needs a separate pass.
    remaining_docs = (
        exclude_documents(docs, _match_blocks(docs, other_blocks))
        if other_blocks
        else docs
    )
    return filter_by_text(remaining_docs, sanitize_text(), is_clean, _SLICE_BYTES)


def _broadcast_blocks(
    items: DataFrame, error_rate: float, min_chars: int, block_chars: int
) -> list[Broadcast]:
    """Broadcast an :class:`ItemMatcher` for each block of items. Always returns at least one."""
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError("error_rate must be from 0 to under 1, and min_chars positive")
    items = items.select(F.col("item_id").cast("long"), sanitize_text().alias("text"))
    total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_chars)
    block_id_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    blocks = (
        items.filter(block_id_col == block_id).collect()
        for block_id in range(num_blocks)
    )
    broadcast = items.sparkSession.sparkContext.broadcast
    return [broadcast(ItemMatcher(block, error_rate, min_chars)) for block in blocks]


def _match_blocks(docs: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    block_matches = (
        map_batches(
            select_texts(docs), partial(_search_batches, block=block), _MATCHES_SCHEMA
        )
        for block in blocks
    )
    return reduce(DataFrame.union, block_matches)


def _search_batches(batches: Batches, block: Broadcast) -> Batches:
    for batch in slice_batches(batches, _SLICE_BYTES):
        doc_ids = batch["doc_id"].to_pylist()
        matches = block.value.search(batch["text"].to_pylist())
        yield rows_to_batch(
            [(doc_ids[row], *fields) for row, *fields in matches], _MATCHES_SCHEMA
        )


def normalise(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points and per-text offsets, with a single space after each word.

    A word is a run of letters and digits.
    """
    casefolded = [text.casefold() + " " for text in texts]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), np.uint32)
    is_alnum = _alphanumeric_table().take(code_points)
    keep_indices = np.flatnonzero(is_alnum | np.roll(is_alnum, 1))
    offsets = np.searchsorted(
        keep_indices, arrays.counts_to_offsets([len(text) for text in casefolded])
    )
    return np.where(is_alnum, code_points, np.uint32(ord(" ")))[keep_indices], offsets


def edit_distances[Bits](match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    Uses Myers' algorithm. For each text character, ``match_masks`` holds a bitmask of the matching
    pattern positions. Masks are arbitrary-precision integers for a single pattern, or unsigned
    integer arrays to process many patterns at once.
    """
    # vp/vn and hp/hn are the positive/negative vertical and horizontal delta vectors, and d0 marks
    # zero diagonal deltas.
    full_mask = (1 << length) - 1
    last_bit = length - 1
    vp = full_mask
    vn = full_mask & 0
    distance = length
    for eq in match_masks:
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + (hp >> last_bit & 1) - (hn >> last_bit & 1)
        hp, hn = hp << 1, hn << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        yield distance


class ItemMatcher:
    """A search index over one block of benchmark items."""

    def __init__(
        self, items: list[tuple[int | None, str]], error_rate: float, min_chars: int
    ):
        code_points, offsets = normalise([text for _, text in items])
        joined_text = _decode_code_points(code_points)
        patterns = [
            (item_id, joined_text[start:stop].rstrip())
            for (item_id, _), (start, stop) in zip(items, pairwise(offsets))
        ]
        self._short = _WholeWordMatcher(
            [entry for entry in patterns if 0 < len(entry[1]) < min_chars]
        )
        self._items = [
            (item_id, pattern, math.floor(len(pattern) * error_rate + 1e-9))
            for item_id, pattern in patterns
            if len(pattern) >= min_chars
        ]
        postings, windows, masks = {}, [], []
        for item_idx, (_, pattern, max_edits) in enumerate(self._items):
            seed_offsets = [
                len(pattern) * seed_idx // (max_edits + 1)
                for seed_idx in range(max_edits + 2)
            ]
            num_windows = max(1, (max_edits + 1) // _WINDOW_PIECES)
            for seed_indices in np.array_split(range(max_edits + 1), num_windows):
                start = seed_offsets[seed_indices[0]]
                window = pattern[start : seed_offsets[seed_indices[-1] + 1]][
                    :_WORD_BITS
                ]
                for seed_idx in seed_indices:
                    posting = (len(windows), seed_offsets[seed_idx + 1] - 1 - start)
                    postings.setdefault(
                        pattern[seed_offsets[seed_idx] : seed_offsets[seed_idx + 1]], []
                    ).append(posting)
                windows.append(
                    (
                        item_idx,
                        start,
                        len(window),
                        len(seed_indices) - 1,
                        len(pattern),
                        max_edits,
                    )
                )
                position_masks = _build_position_masks(
                    ord(char) % _CLASSES for char in window
                )
                masks.append(
                    np.array(
                        [
                            position_masks.get(char_class, 0)
                            for char_class in range(_CLASSES)
                        ],
                        np.uint64,
                    )
                )

        self._stretches = np.array(windows).T
        self._masks = np.array(masks).ravel()
        self._uses = np.array(list(chain.from_iterable(postings.values()))).T
        self._use_bounds = arrays.counts_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._pieces = _build_automaton(postings)

    def search(self, texts: list[str]) -> Iterator[tuple[int, int | None, int, float]]:
        """Yield (text index, item id, edit distance, similarity) for each match."""
        code_points, offsets = normalise(texts)
        joined_text = _decode_code_points(code_points)
        min_distances = {}
        for row, item_id in self._short.search(joined_text, code_points, offsets):
            yield row, item_id, 0, 1.0
        if not self._items:
            return
        regions = np.empty((3, 0), np.int64)
        for ends, posting_indices in self._piece_hits(joined_text):
            candidates = self._hopeful_regions(
                code_points, offsets, ends, posting_indices
            )
            regions = arrays.merge_spans(*np.hstack((regions, candidates)))
        for pair_key, start, stop in regions.T.tolist():
            _, pattern, max_edits = self._items[pair_key % len(self._items)]
            position_masks = _build_position_masks(pattern)
            match_masks = (
                position_masks.get(char, 0) for char in joined_text[start:stop]
            )
            distance = min(edit_distances(match_masks, len(pattern)))
            if distance <= min_distances.get(pair_key, max_edits):
                min_distances[pair_key] = distance
        for pair_key, distance in min_distances.items():
            row, item_idx = divmod(pair_key, len(self._items))
            item_id, pattern, _ = self._items[item_idx]
            yield row, item_id, distance, 1 - distance / len(pattern)

    def _piece_hits(self, joined_text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of seed hits as (end positions, posting indices).

        Each hit is repeated once per posting, that is, per use of that seed by an item.
        """
        for ends, seed_ids in _iter_hit_batches(self._pieces, joined_text):
            posting_starts = self._use_bounds[seed_ids]
            counts = self._use_bounds[seed_ids + 1] - posting_starts
            for start, stop in arrays.chunk_by_size(counts, 2 * _HIT_BATCH_SIZE):
                chunk = slice(start, stop)
                yield np.repeat(ends[chunk], counts[chunk]), arrays.concat_ranges(
                    posting_starts[chunk], counts[chunk]
                )

    def _hopeful_regions(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        ends: np.ndarray,
        posting_indices: np.ndarray,
    ) -> np.ndarray:
        """Return candidate regions for the hits that pass the window filter.

        Each region has a composite (text, item) key and the start and end of the span to verify.
        """
        window_idx, seed_end = self._uses[:, posting_indices]
        (
            item_idx,
            window_start,
            window_length,
            max_window_edits,
            item_length,
            max_edits,
        ) = self._stretches[:, window_idx]
        scan_start = ends - seed_end - max_window_edits
        mask_offset = window_idx * _CLASSES
        match_masks = (
            self._masks[
                mask_offset
                + (code_points.take(scan_start + step, mode="clip") & (_CLASSES - 1))
            ]
            for step in range((window_length + 2 * max_window_edits).max())
        )
        distance = reduce(
            np.minimum, edit_distances(match_masks, window_length.astype(np.uint64))
        )
        row = np.searchsorted(offsets, ends, "right") - 1
        start = ends - seed_end - window_start
        regions = (
            row * len(self._items) + item_idx,
            np.maximum(start - max_edits, offsets[row]),
            np.minimum(start + item_length + max_edits, offsets[row + 1] - 1),
        )
        return np.stack(regions)[:, distance <= max_window_edits]


class _WholeWordMatcher:
    """An exact, whole-word matcher for normalised items."""

    def __init__(self, items: list[tuple[int | None, str]]):
        ids_by_pattern = {}
        for item_id, pattern in items:
            ids_by_pattern.setdefault(pattern, []).append(item_id)
        self._ids = list(ids_by_pattern.values())
        self._lengths = np.array([len(pattern) for pattern in ids_by_pattern])
        self._patterns = _build_automaton(ids_by_pattern)

    def search(
        self, joined_text: str, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int | None]]:
        """Yield (text index, item id) once per matching pair, even if the item occurs repeatedly."""
        if not self._ids:
            return
        matches = set()
        is_word_boundary = _word_boundary_table()
        for ends, pattern_ids in _iter_hit_batches(self._patterns, joined_text):
            starts = ends + 1 - self._lengths[pattern_ids]
            rows = np.searchsorted(offsets, ends, "right") - 1
            before, first, last, after = is_word_boundary[
                code_points[[starts - 1, starts, ends, ends + 1]]
            ]
            is_whole_word = (
                (before | first) & (last | after) & (starts >= offsets[rows])
            )
            matches.update(
                zip(rows[is_whole_word].tolist(), pattern_ids[is_whole_word].tolist())
            )
        for row, pattern_id in sorted(matches):
            yield from ((row, item_id) for item_id in self._ids[pattern_id])


def _build_automaton(patterns: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern_id, pattern in enumerate(patterns):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    return automaton


def _iter_hit_batches(
    automaton: ahocorasick.Automaton, text: str
) -> Iterator[np.ndarray]:
    """Yield batches of automaton hits as (end positions, pattern ids)."""
    hits = automaton.iter(text)
    while len(
        batch := np.fromiter(
            chain.from_iterable(islice(hits, _HIT_BATCH_SIZE)), np.int64
        )
    ):
        yield batch.reshape(-1, 2).T


def _build_position_masks(symbols: Iterable) -> dict:
    """Map each symbol to a bitmask of the positions where it occurs."""
    masks = {}
    for position, symbol in enumerate(symbols):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


@cache
def _word_boundary_table() -> np.ndarray:
    """Build a lookup table of the code points that allow a word boundary on either side."""
    is_boundary = ~_alphanumeric_table()
    for first, last in _UNSPACED_SCRIPTS:
        is_boundary[first : last + 1] = True
    return is_boundary


@cache
def _alphanumeric_table() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
