import random
from collections import defaultdict
from unittest.mock import patch

import duckdb
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from tripfold.llm import exact_dedup
from tripfold.llm.exact_dedup import (
    ContentHashTable,
    Copies,
    GraceHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tripfold.llm.queries import EXACT_DUPLICATE_GROUPS


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 3_000])
def test_duplicate_groups_match_duckdb_with_and_without_spilling(spark, table_bytes):
    rng = random.Random(1)
    long_text = generate_prose(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab ",
        "a b",
        "A b",
        long_text,
        long_text + "\n",
        long_text + "x",
    ]
    texts += ["a third of all rows"] * 300 + [
        generate_prose(rng, 2, 12) for _ in range(600)
    ]
    docs = documents(spark, zip(rng.sample(range(-1_000, 1_000), len(texts)), texts))
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(EXACT_DUPLICATE_GROUPS).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(find_exact_duplicates(docs, table_bytes)), expected)


def test_repartitions_oversized_buckets_recursively_and_deletes_spill_files(tmp_path):
    contents = [b"%d" % (doc_id % 700) for doc_id in range(2_000)] + [b"x" * 9_000] * 3
    expected = defaultdict(list)
    groups = []
    spill_depths = set()
    with GraceHashTable(5_000, tmp_path.as_uri()) as table:
        for doc_id, content in enumerate(contents):
            expected[content].append(doc_id)
            table.add(Copies(content, 0, doc_id, 1, [doc_id]))
        for group in table.groups():
            groups.append(group)
            spill_depths.add(len(list(tmp_path.iterdir())))
    assert max(spill_depths) >= 2
    assert len(groups) == len(expected)
    assert {group.content: sorted(group.members) for group in groups} == expected
    assert not list(tmp_path.iterdir())


def test_hash_collisions_do_not_merge_distinct_contents():
    table = ContentHashTable()
    with patch.object(exact_dedup, "xxh3_64_intdigest", lambda content: 63):
        for doc_id in range(200):
            table.add(Copies(b"%d" % (doc_id % 100), 0, doc_id, 1, [doc_id]))
    assert sorted((group.keep_id, group.size) for group in table) == [
        (n, 2) for n in range(100)
    ]


def test_keeps_longest_text_then_smallest_id_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, "ab"), (3, "a b"), (2, "ab "), (2, "ab "), (None, "c"), (4, None)]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(deduped_df).items()
    } == {2: "ab ", 4: None}


def test_empty_table_has_no_duplicate_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
