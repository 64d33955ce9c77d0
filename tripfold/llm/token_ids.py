"""Shared tokenizer utilities: token id columns and a word encoding cache."""

import os
import string
from collections.abc import Callable
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripfold.llm import arrays

ID_LIST_TYPE = pa.list_(pa.int32())

_NUM_CACHE_SLOTS = 1 << 22
_WORD_BATCH_SIZE = 1_000
# ASCII punctuation, excluding the characters used in special tokens.
_IS_PUNCTUATION = np.isin(
    range(256), [ord(char) for char in string.punctuation if char not in "<>[]|_/"]
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def build_id_column(
    ids: np.ndarray, offsets: np.ndarray, packed: bool = False
) -> pa.Array:
    """Build a column of token id lists, or of little-endian uint32 bytes if ``packed`` is set."""
    if packed:
        return arrays.to_binary_column(ids.astype("<u4"), offsets)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def id_column_type(packed: bool) -> pa.DataType:
    """Return the Arrow type produced by :func:`build_id_column`."""
    return pa.binary() if packed else ID_LIST_TYPE


def flatten_id_lists(
    id_lists: pa.Array, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the id lists and convert ``group_offsets`` from list indices to token offsets."""
    offsets = id_lists.offsets.to_numpy().astype(np.int64)
    return id_lists.flatten().to_numpy(), offsets[group_offsets] - offsets[0]


def is_punctuation_after_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the punctuation bytes that directly follow an ASCII letter."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    mask = np.roll(is_letter, 1) & ~is_letter & (data != ord(" "))
    mask[mask] = _IS_PUNCTUATION[data[mask]]
    return mask


class WordEncodingCache:
    """Caches token ids per word. Words are compared in full, so hash collisions are safe.

    Each word's index is stored in one of two slots derived from its hash; 0 marks an empty slot.
    Above ``max_bytes`` the newest entries are evicted, since frequent words tend to appear early.
    """

    def __init__(self, max_bytes: int = 40 << 20):
        self._max_bytes = max_bytes
        self._words = pa.array([b""], pa.binary())
        self._ids = pa.array([[]], ID_LIST_TYPE)

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_start: np.ndarray,
        encode_words: Callable[[list[str]], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts at ``is_word_start`` and return their token ids and per-text offsets."""
        word_boundaries = np.append(is_word_start, True)
        word_boundaries[offsets] = True
        word_boundaries = np.flatnonzero(word_boundaries)
        dict_encoded = pc.dictionary_encode(
            arrays.to_binary_column(data, word_boundaries)
        )
        cache_indices = self._numbers(dict_encoded.dictionary, encode_words)
        id_lists = self._ids.take(cache_indices).take(dict_encoded.indices)
        self._forget_excess()
        return flatten_id_lists(id_lists, np.searchsorted(word_boundaries, offsets))

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.zeros(_NUM_CACHE_SLOTS, np.int32)

    def _numbers(
        self, words: pa.Array, encode_words: Callable[[list[str]], pa.Array]
    ) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and inserting any misses."""
        data, offsets = arrays.to_flat_bytes(words)
        hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
        first_slot = hashes & (_NUM_CACHE_SLOTS - 1)
        second_slot = hashes >> 32 & (_NUM_CACHE_SLOTS - 1)
        cache_indices = np.zeros(len(words), np.int32)
        for candidates in (self._slots[first_slot], self._slots[second_slot]):
            is_hit = pc.equal(self._words.take(candidates), words).to_numpy(
                zero_copy_only=False
            )
            cache_indices[is_hit] = candidates[is_hit]

        misses = np.flatnonzero(cache_indices == 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = batched(
            new_words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(encode_words(list(batch)) for batch in batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._slots[
            np.where(self._slots[first_slot] == 0, first_slot, second_slot)[misses]
        ] = cache_indices[misses]
        return cache_indices

    def _forget_excess(self) -> None:
        while (
            len(self._words) > 1
            and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            new_size = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
            self._slots[self._slots >= new_size] = 0
