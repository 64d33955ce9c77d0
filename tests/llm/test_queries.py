"""Compare the named queries with simple reference implementations on a sample dataset."""

import hashlib
import html
import re
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import by_hand
from tests.llm.made_up import collect_by_doc_id
from tripfold.llm import queries
from tripfold.llm.token_ids import get_vocabulary_path


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table(data_dir, "documents")}


def table(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def figures(df) -> dict[int, tuple]:
    return {
        doc_id: tuple(row.values())[1:] for doc_id, row in collect_by_doc_id(df).items()
    }


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_page_main_texts(spark, data_dir):
    expected = []
    for page in table(data_dir, "pages"):
        article = page.pop("html").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(collect_rows(queries.page_main_texts(spark, data_dir)), expected)


def test_near_duplicate_components(spark, data_dir, texts):
    expected = {
        doc_id: row[:2]
        for doc_id, row in by_hand.jaccard_components(texts, 3, "0.9").items()
    }
    assert figures(queries.near_duplicate_components(spark, data_dir)) == expected


def test_repeated_passages(spark, data_dir, texts):
    expected = {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(deduplicated),
        )
        for doc_id, (spans, deduplicated) in by_hand.remove_repeated_substrings(
            texts, 100
        ).items()
    }
    assert figures(queries.repeated_passages(spark, data_dir)) == expected


def test_benchmark_leaks(spark, data_dir, texts):
    expected = [
        (doc_id, item["item_id"])
        for item in table(data_dir, "benchmark")
        for doc_id, text in texts.items()
        if item["text"].casefold() in text.casefold()
    ]
    actual = queries.benchmark_leaks(spark, data_dir).collect()
    assert expected and sorted(row[:2] for row in actual) == sorted(expected)


def test_secret_spans(spark, data_dir, texts):
    actual = figures(queries.secret_spans(spark, data_dir))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = by_hand.find_base_secrets(text)
        counts = map("".join(spans).count, ("assign", "access", "hex"))
        assert actual[doc_id][:4] == (*counts, sha256(",".join(spans).encode()))
        assert set(spans) <= set(actual[doc_id][4].split(","))


def test_secret_assignment_spans_start_at_variable_name(spark, tmp_path):
    # These credentials are fake.
    text = f"🚕 token = '{'ab' * 12}' passwd=short secret:AKIA{'Z' * 16}"
    docs = spark.createDataFrame(
        [(1, text, "web")], "doc_id long, text string, source string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35,assign:50:77,access:57:77"
    actual = figures(queries.secret_spans(spark, str(tmp_path)))
    assert actual[1][:5] == (2, 1, 1, sha256(spans.encode()), spans)


def test_quality_scores_on_held_out_labels(spark, sample_data):
    actual = collect_by_doc_id(
        queries.quality_scores(spark, str(sample_data / "sf0.1"))
    )
    for doc_id, row in actual.items():
        assert row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    labels = table(sample_data / "sf0.1", "labels")
    for quality in (0, 1):
        rows = (
            actual[label["doc_id"]] for label in labels if label["quality"] == quality
        )
        is_correct = [row["predicted"] == quality for row in rows if row["held_out"]]
        assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_token_record_files(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    expected = {}
    offset = 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        expected[doc_id] = offset, len(ids), zlib.crc32(pack_token_ids(ids))
        offset += len(ids)
    assert figures(queries.token_record_files(spark, data_dir)) == expected


def test_byte_bpe_round_trip(spark, data_dir, texts):
    encode = by_hand.load_tiktoken_encoding(
        get_vocabulary_path("byte_bpe_50k.tiktoken")
    ).encode_ordinary
    assert figures(queries.byte_bpe_round_trip(spark, data_dir)) == {
        doc_id: (
            len(encode(text)),
            sha256(pack_token_ids(encode(text))),
            sha256(text.encode()),
        )
        for doc_id, text in texts.items()
    }


def test_exact_duplicate_groups(spark, data_dir):
    documents = duckdb.read_parquet(f"{data_dir}/documents.parquet")
    expected = documents.query(
        "documents", queries.EXACT_DUPLICATE_GROUPS
    ).to_arrow_table()
    assert_same_rows(
        collect_rows(queries.exact_duplicate_groups(spark, data_dir)),
        expected.to_pylist(),
    )


def test_document_licenses(spark, data_dir, texts):
    phrases = {
        "Apache-2.0": "under the apache license",
        "CC-BY-NC-4.0": "under cc by-nc",
        "GPL-3.0": "under the gnu general public",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = {
        doc_id: [name for name, phrase in phrases.items() if phrase in text.lower()]
        for doc_id, text in texts.items()
    }
    actual = collect_by_doc_id(queries.document_licenses(spark, data_dir))
    assert any(expected.values())
    assert {doc_id: row["licenses"] for doc_id, row in actual.items()} == expected
