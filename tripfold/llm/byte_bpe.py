"""Byte-level BPE with a two-tier lookup.

Pre-tokens in the vocabulary are resolved by a minimal perfect hash. All others are merged from
their bytes, using a linked list of symbols and a min-heap of pair ranks.
"""

import base64
import unicodedata
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tripfold.llm import arrays
from tripfold.llm.corpus import select_texts
from tripfold.llm.perfect_hash import PerfectHash
from tripfold.llm.tasks import Batches, map_batches, slice_batches
from tripfold.llm.token_ids import (
    ID_LIST_TYPE,
    WordEncodingCache,
    build_id_column,
    id_column_type,
    flatten_id_lists,
    is_punctuation_after_letter,
)

# The pre-tokenisation pattern that the public rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_FAST_SPLIT = regex.compile(SPLIT_PATTERN)
_LIBRARY_SPLIT = Split(Regex(SPLIT_PATTERN), "isolated")
_SLICE_BYTES = 2 << 20


class ByteBpe:
    """A byte-level BPE tokeniser in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must count up from 0")
        self._ranks = ranks
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._whole_tokens = PerfectHash(self._tokens)
        self._memory = WordEncodingCache()

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            pairs = (
                line.rstrip().rpartition(b" ") for line in rank_file if line.strip()
            )
            return cls({base64.b64decode(token): int(rank) for token, _, rank in pairs})

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a text column into a flat array of token ids and per-text offsets."""
        data, offsets = arrays.to_flat_bytes(column)
        # Pre-tokens never cross a letter-to-punctuation or visible-to-whitespace boundary, so it is
        # safe to split there. Printable ASCII and U+00C0 to U+07FF are known to be non-whitespace.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_word_start = arrays.is_ascii_whitespace(data) & np.roll(
            is_visible, 1
        ) | is_punctuation_after_letter(data)
        return self._memory.encode(data, offsets, is_word_start, self._encode_words)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes. Raises ``IndexError`` for an out-of-vocabulary id."""
        data, token_offsets = arrays.to_flat_bytes(self._tokens.take(ids))
        return arrays.to_binary_column(data, token_offsets[offsets])

    def merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges in ascending rank order, leftmost first on ties, and return token ids.

        Symbols are indexed by their start offset. The heap uses lazy deletion: an entry is skipped
        if it no longer spans two adjacent symbols. Runs in O(n log n) for a pre-token of n bytes.
        """
        get_rank, size = self._ranks.get, len(pre_token)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pre_token[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if not middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pre_token[prev_start[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(pre_token[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pre_token[start : next_start[start]]))
            start = next_start[start]
        return ids

    def _encode_words(self, words: list[str]) -> pa.Array:
        pre_tokens_by_word = [_pre_tokenize(word) for word in words]
        dict_encoded = pc.dictionary_encode(
            pa.array(chain.from_iterable(pre_tokens_by_word), pa.binary())
        )
        vocab_ranks = self._whole_tokens.find(dict_encoded.dictionary).tolist()
        ids = [
            [rank] if rank >= 0 else self.merge(pre_token)
            for rank, pre_token in zip(vocab_ranks, dict_encoded.dictionary.to_pylist())
        ]
        offsets = arrays.counts_to_offsets(
            [len(pre_tokens) for pre_tokens in pre_tokens_by_word]
        )
        return build_id_column(
            *flatten_id_lists(
                pa.array(ids, ID_LIST_TYPE).take(dict_encoded.indices), offsets
            )
        )


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``n_tokens`` and ``token_ids`` without a shuffle.

    Rows with a null or duplicate ``doc_id`` are kept. No special tokens are added, and null or
    empty text produces no tokens. Token ids are returned as a list, or as little-endian unsigned
    32-bit integers if ``packed`` is set. ``decode`` adds ``decoded``, the bytes decoded from the
    ids, and ``round_trips``, which is true if they equal the text.
    """
    fields = {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": id_column_type(packed),
    }
    if decode:
        fields |= {"decoded": pa.binary(), "round_trips": pa.bool_()}
    schema = pa.schema(fields)
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = broadcast_bpe.value.encode(batch["text"])
            columns = [
                batch["doc_id"],
                pa.array(np.diff(offsets)),
                build_id_column(ids, offsets, packed),
            ]
            if decode:
                decoded = broadcast_bpe.value.decode(ids, offsets)
                columns += [decoded, pc.equal(decoded, batch["text"].cast(pa.binary()))]
            yield pa.record_batch(columns, schema=schema)

    return map_batches(select_texts(docs), encode_batches, schema)


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids`` list, returning ``doc_id`` and the ``decoded`` bytes.

    Null lists are treated as empty and null ids are skipped. An out-of-vocabulary id fails the job.
    """
    schema = pa.schema({"doc_id": pa.int64(), "decoded": pa.binary()})
    broadcast_bpe = encoded.sparkSession.sparkContext.broadcast(bpe)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = flatten_id_lists(
                batch["token_ids"], np.arange(batch.num_rows + 1)
            )
            decoded = broadcast_bpe.value.decode(ids, offsets)
            yield pa.record_batch([batch["doc_id"], decoded], schema=schema)

    ids = F.array_compact(F.coalesce(F.col("token_ids").cast("array<int>"), F.array()))
    tokens_df = encoded.select(F.col("doc_id").cast("long"), ids.alias("token_ids"))
    return map_batches(tokens_df, decode_batches, schema)


def _pre_tokenize(word: str) -> list[str]:
    """Split a word into pre-tokens using ``SPLIT_PATTERN``.

    ``regex`` supports new Unicode letters sooner than the tokeniser libraries whose ids a model
    expects. Words with a code point that Python reports as unassigned therefore fall back to the
    slower library splitter.
    """
    if word.isprintable() or "Cn" not in map(unicodedata.category, set(word)):
        return _FAST_SPLIT.findall(word)
    return [pre_token for pre_token, _ in _LIBRARY_SPLIT.pre_tokenize_str(word)]
