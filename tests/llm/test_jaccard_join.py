import math
import random
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from tests.conftest import create_isolated_session
from tests.llm import by_hand
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_prose,
)
from tripfold.llm import buckets, prefix_index
from tripfold.llm.components import connected_components
from tripfold.llm.corpus import select_texts as only_texts
from tripfold.llm.jaccard_join import (
    drop_near_duplicates,
    compute_incremental_overlaps,
    find_jaccard_components,
)
from tripfold.llm.prefix_index import find_candidates
from tripfold.llm.shingles import compute_shingle_stats


@pytest.fixture(scope="module")
def texts() -> by_hand.Texts:
    """Generate large duplicate clusters, near-threshold pairs, an edit chain and short texts."""
    rng = random.Random(4)
    base_text = generate_prose(rng, 120)
    shared_passage = generate_prose(rng, 50)
    edit_chain = [generate_prose(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        base_text.upper(),
        *[generate_prose(rng, 40)] * 140,
    ]
    corpus += [apply_random_edits(rng, base_text, rng.randrange(9)) for _ in range(200)]
    corpus += [
        f"{generate_prose(rng, rng.randrange(12))} {shared_passage}" for _ in range(80)
    ]
    corpus += [" ".join(rng.choices("abC", k=rng.randrange(25))) for _ in range(120)]
    return dict(zip(rng.sample(range(-5_000, 5_000), len(corpus)), corpus))


@pytest.mark.parametrize(
    "width, threshold, cell_docs, count_links",
    [
        (3, "0.9", 200, False),
        (3, "0.9", 12, True),
        (5, "0.8", 12, False),
        (1, "0.5", 200, True),
    ],
)
def test_jaccard_join_matches_brute_force(
    spark, texts, width, threshold, cell_docs, count_links
):
    docs = documents(spark, texts.items())
    actual = collect_by_doc_id(
        find_jaccard_components(docs, width, float(threshold), count_links, cell_docs)
    )
    columns = ["n_shingles", "component_id", "n_links"][: 2 + count_links]
    expected = by_hand.jaccard_components(texts, width, threshold)
    assert {
        doc_id: tuple(row[name] for name in columns) for doc_id, row in actual.items()
    } == {doc_id: values[: len(columns)] for doc_id, values in expected.items()}


def test_two_stage_shuffle_produces_same_candidates(spark, monkeypatch):
    rng = random.Random(18)
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "25"})
    base_text = generate_prose(rng, 60)
    rows = (
        (doc_id, apply_random_edits(rng, base_text, doc_id % 10 == 0))
        for doc_id in range(2_000)
    )
    docs = only_texts(documents(session, rows))
    args = docs, compute_shingle_stats(docs, 3), 3, Fraction(9, 10)
    expected = sorted(find_candidates(*args).collect())
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", 2)
    assert expected and sorted(find_candidates(*args).collect()) == expected


def test_first_shuffle_stage_keeps_top_two_duplicates_per_lane():
    # Fields: token, size, position, family, document id, probe flag, lane.
    postings = np.array(
        [
            (7, 50, doc_id, 1, doc_id, 0, lane)
            for lane in range(3)
            for doc_id in (4, 2, 3)
        ]
    ).T
    packed_buckets = prefix_index._pack_buckets(postings, np.zeros(9, int))
    ((_, retained_postings),) = prefix_index._unpack_buckets(iter([packed_buckets]))
    assert retained_postings[[4, 6]].T.tolist() == [
        [doc_id, lane] for lane in range(3) for doc_id in (2, 3)
    ]


def test_candidate_count_is_linear_in_cluster_size(spark):
    rng = random.Random(5)
    base_text = generate_prose(rng, 200)
    docs = only_texts(
        documents(
            spark,
            ((n, apply_random_edits(rng, base_text, n % 3)) for n in range(3_000)),
        )
    )
    assert (
        3_000
        <= find_candidates(
            docs, compute_shingle_stats(docs, 3), 3, Fraction(9, 10)
        ).count()
        <= 12_000
    )


def test_shared_passage_yields_few_candidates_without_frequency_stats(spark):
    rng = random.Random(19)
    shared_passage = generate_prose(rng, 80)
    docs = only_texts(
        documents(
            spark,
            ((n, f"{generate_prose(rng, 720)} {shared_passage}") for n in range(200)),
        )
    )
    shingle_stats = compute_shingle_stats(docs, 5)
    zeroed_stats = replace(shingle_stats, levels=np.zeros_like(shingle_stats.levels))
    assert find_candidates(docs, zeroed_stats, 5, Fraction(4, 5)).count() < 200


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)])
def test_subsets_at_threshold_are_candidates_when_missing_rarest_shingles(
    spark, threshold
):
    def build_text(group_id: int, num_words: int) -> str:
        return " ".join(f"g{group_id}w{i}" for i in range(num_words))

    sizes = [*range(1, 60), *range(60, 1_200, 37)]
    subsets = [(-size, build_text(size, math.ceil(size * threshold))) for size in sizes]
    docs = only_texts(
        documents(
            spark, [*subsets, *((size, build_text(size, size)) for size in sizes)]
        )
    )
    shingle_stats = compute_shingle_stats(only_texts(documents(spark, subsets * 20)), 1)
    candidates = find_candidates(docs, shingle_stats, 1, threshold).collect()
    family_by_doc_id = {row.doc_id: row.family for row in candidates}
    assert {(row.doc_id, row.partner) for row in candidates} == {
        (doc_id, family_by_doc_id[-doc_id])
        for size in sizes
        for doc_id in (size, -size)
    }


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    long_text = generate_prose(random.Random(6), 150_000)
    rows = [
        (1, "a b c d e"),
        (2, "A b c d"),
        (3, "f g h i"),
        (4, "f g h"),
        (4, "f g h"),
    ]
    rows += [(None, "z"), (5, None), (6, ""), (7, long_text), (8, f"start {long_text}")]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs, width=1, threshold=0.8)
    assert deduped_df.columns == docs.columns
    assert sorted(collect_by_doc_id(deduped_df)) == [1, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_links(spark, rows):
    actual = find_jaccard_components(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [(doc_id, 0, doc_id) for doc_id, _ in rows]


def test_incremental_overlaps_match_set_intersection_sizes():
    rng = random.Random(7)
    base_sets = [set(rng.sample(range(300), 80)) for _ in range(3)]
    sets = [
        base ^ set(rng.sample(range(300), num_edits))
        for base in base_sets
        for num_edits in range(9)
    ]
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    actual = [
        overlaps.tolist()
        for overlaps in compute_incremental_overlaps(arrays, arrays[::2])
    ]
    assert actual == [[len(left & right) for right in sets[::2]] for left in sets]


def test_long_chain_of_random_ids_forms_one_component(spark):
    ids = random.Random(8).sample(range(1_000), 120)
    edges_df = spark.createDataFrame(
        [*zip(ids, ids[1:]), (2_001, 2_000), (7_000, 7_000)]
    )
    expected = dict.fromkeys(set(ids) - {min(ids)}, min(ids)) | {2_001: 2_000}
    assert dict(connected_components(edges_df).collect()) == expected
