import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from tripfold.llm.decontamination import (
    ItemMatcher,
    find_benchmark_matches,
    drop_contaminated,
    edit_distances,
)

# Synthetic benchmark question.
QUESTION = "Which street, named after a bridge, crosses the große Ring twice?"


def create_items_df(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def normalize_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.casefold()))


def misspelt(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.text("abc", min_size=1, max_size=150), st.text("abc", min_size=1, max_size=200)
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    match_masks = (
        sum(
            1 << pos for pos, pattern_char in enumerate(pattern) if pattern_char == char
        )
        for char in text
    )
    assert min(
        edit_distances(match_masks, len(pattern))
    ) == by_hand.min_substring_edit_distance(pattern, text)


@pytest.mark.parametrize("percent", [0, 2, 10, 25])
def test_search_matches_brute_force_near_max_edit_distance(percent):
    rng = random.Random(percent)
    items = list(
        enumerate(
            [
                *(generate_prose(rng, num_words) for num_words in (3, 5, 9, 20, 45)),
                "la " * 20,
            ]
        )
    )
    texts = []
    for _, item in items * 12:
        num_edits = max(0, len(item) * percent // 100 + rng.randrange(-2, 4))
        prefix, suffix = (generate_prose(rng, rng.randrange(4)) for _ in range(2))
        texts.append(prefix + misspelt(rng, item, num_edits) + suffix)
    expected = {
        (row_index, item_id, distance)
        for row_index, text in enumerate(texts)
        for item_id, item in items
        if (
            distance := by_hand.min_substring_edit_distance(
                normalize_text(item), normalize_text(text)
            )
        )
        <= len(normalize_text(item)) * percent // 100
    }
    matches = ItemMatcher(items, percent / 100, min_chars=1).search(texts)
    assert 10 < len(expected) < len(texts)
    assert sorted(match[:3] for match in matches) == sorted(expected)


def test_matches_do_not_cross_text_boundaries():
    assert not list(
        ItemMatcher([(1, QUESTION)], 0.1, 20).search([QUESTION[:30], QUESTION[30:]])
    )


def test_short_items_require_exact_whole_word_match():
    # The questions are synthetic and the misspelling is intentional.
    items = [(1, "Who built it?"), (2, "who built it"), (3, "哪座桥最长？")]
    hits = ["WHO built it? Who built it!", "请问哪座桥最长呢", "请问who built it呢"]
    misses = [
        "",
        "who built items",
        "xwho built it",
        "who bilt it",
        "who built",
        "it",
        "哪座桥最短",
    ]
    matches = ItemMatcher(items, 0.1, 20).search(hits + misses)
    assert sorted(matches) == [
        (*pair, 0, 1.0) for pair in [(0, 1), (0, 2), (1, 3), (2, 1), (2, 2)]
    ]


@pytest.mark.parametrize("block_chars", [1_000, 30])
def test_drops_rows_containing_short_items(spark, block_chars):
    docs = documents(
        spark, [(1, "The old ferry."), (2, "The old ferryman."), (3, QUESTION)]
    )
    items = create_items_df(spark, [(1, QUESTION), (2, "old ferry")])
    assert list(
        collect_by_doc_id(drop_contaminated(docs, items, block_chars=block_chars))
    ) == [2]


@pytest.mark.parametrize("block_chars", [1_000, 60])
def test_handles_edge_case_rows_across_block_sizes(spark, block_chars):
    short_items = [(2, None), (3, "word"), (4, "?! " * 9)]
    items = create_items_df(spark, [(1, QUESTION), (None, QUESTION), *short_items])
    trailing_match_text = f"{generate_prose(random.Random(9), 300_000)} {QUESTION.replace('bridge', 'brige')}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, QUESTION.upper()),
        (20, QUESTION),
        (None, trailing_match_text),
    ]
    matches = find_benchmark_matches(
        documents(spark, rows), items, block_chars=block_chars
    ).collect()
    distances = [(20, 0), (20, 0), (None, 1)]
    expected = Counter(
        (doc_id, item_id, distance)
        for doc_id, distance in distances
        for item_id in (1, None)
    )
    expected[EDGE_CASE_TEXTS.index("word"), 3, 0] = 1
    assert Counter(row[:3] for row in matches) == expected


def test_drops_only_contaminated_rows(spark):
    docs = documents(
        spark, [(1, QUESTION.replace(" ", " |\n")), (2, QUESTION[:40]), (3, None)]
    )
    clean_df = drop_contaminated(docs, create_items_df(spark, [(1, QUESTION)]))
    assert clean_df.columns == docs.columns and sorted(collect_by_doc_id(clean_df)) == [
        2,
        3,
    ]


def test_drops_rows_matching_items_in_any_block(spark):
    rng = random.Random(19)
    items = [(item_id, generate_prose(rng, 12)) for item_id in range(12)]
    docs = documents(
        spark, [*items, (20, generate_prose(rng, 12)), (20, None), (None, "no id")]
    )
    clean_df = drop_contaminated(docs, create_items_df(spark, items), block_chars=500)
    assert clean_df.columns == docs.columns and list(collect_by_doc_id(clean_df)) == [
        20
    ]


def test_empty_tables_have_no_matches(spark):
    assert find_benchmark_matches(
        documents(spark, []), create_items_df(spark, [(1, QUESTION)])
    ).isEmpty()
    assert find_benchmark_matches(
        documents(spark, [(1, QUESTION)]), create_items_df(spark, [])
    ).isEmpty()
