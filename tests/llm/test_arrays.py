import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import documents
from tripfold.llm import arrays
from tripfold.llm.corpus import deduplicate_by_doc_id

property_settings = settings(deadline=None, derandomize=True, database=None)


@property_settings
@given(st.lists(st.text(" \t\nabé\x00\x1c", max_size=30), min_size=1, max_size=6))
def test_word_spans_match_split_and_respect_text_boundaries(texts):
    data, offsets = arrays.to_flat_bytes(pa.array(["skipped", *texts])[1:])
    starts, ends, word_offsets = arrays.find_word_spans(data, offsets)
    words = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    actual = [words[low:high] for low, high in zip(word_offsets, word_offsets[1:])]
    assert actual == [text.encode().split() for text in texts]


@property_settings
@given(st.lists(st.text("a\x00", max_size=40), min_size=1, max_size=40))
def test_span_hashes_are_equal_iff_bytes_are_equal(values):
    data, offsets = arrays.to_flat_bytes(pa.array(values))
    hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


def test_merges_spans_only_within_same_key():
    key, start, end = np.array(
        [(5, 8, 9), (5, 0, 3), (-1, 2, 90), (5, 3, 6), (5, 1, 2)]
    ).T
    assert arrays.merge_spans(key, start, end).T.tolist() == [
        [-1, 2, 90],
        [5, 0, 6],
        [5, 8, 9],
    ]
    assert arrays.merge_spans(key[:0], start[:0], end[:0]).shape == (3, 0)


def test_pack_unpack_round_trips_int64_values():
    values = np.array([[0, -1, 2**63 - 1], [-(2**63), 7, 256]])
    assert arrays.unpack(arrays.pack(values), 2).tolist() == values.tolist()


def test_deduplicate_by_doc_id_keeps_longest_text_and_drops_null_ids(spark):
    rows = [(1, "a"), (1, "bb"), (1, "aa"), (1, None), (2, "same"), (2, "same")]
    docs = documents(spark, [*rows, (None, "x"), (3, None)])
    deduped_df = deduplicate_by_doc_id(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "bb"),
        (2, "same"),
        (3, None),
    ]
