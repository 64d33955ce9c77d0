"""Secret scanner tests. All credentials are fake."""

import hashlib
import random
import re
from unittest.mock import patch

from pyspark.sql import functions as F

from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.test_plan_shapes import get_query_plan
from tripfold.llm import secret_scan
from tripfold.llm.secret_scan import find_secrets


def generate_fake_key(seed: int, length: int = 36) -> str:
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    return "".join(random.Random(seed).sample(alphabet, length))


def scan(spark, rows):
    """Scan rows for secrets. Document IDs 0-99 have no owner, 100-199 have owner 1, and so on."""
    owner = F.nullif(F.floor(F.col("doc_id") / 100), F.lit(0))
    return find_secrets(
        documents(spark, rows).withColumn("value", owner), "doc_id", "value"
    )


def test_base_spans_match_reference_implementation(spark):
    rng = random.Random(10)
    fragments = ["token", "API_KEY", "Passwd", "ſecret", "=", ": ", '"', "'", " ", "\n"]
    fragments += [
        "🚕",
        "é",
        "AKIA",
        "abc",
        "0123456789ab",
        "ABCDEFGH",
        "token=",
        "secret: ",
    ]
    texts = [*EDGE_CASE_TEXTS, "token: token = abcdefg", "a" * 23, "a" * 24]
    texts += ["f" * 300_000, "token=abcdef " * 9_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    actual = collect_by_doc_id(scan(spark, enumerate(texts)))
    for doc_id, text in enumerate(texts):
        spans = [
            "{kind}:{start}:{end}".format(**secret)
            for secret in actual[doc_id]["secrets"]
            if secret["base"]
        ]
        assert spans == by_hand.find_base_secrets(text), text[:300]


def test_assignment_span_includes_name_but_fingerprint_uses_only_value(spark):
    key = generate_fake_key(11, 12)
    actual = collect_by_doc_id(
        scan(spark, [(100, f"🚕 token={key}"), (200, f'"API_KEY" : "{key}"')])
    )
    secrets = actual[100]["secrets"] + actual[200]["secrets"]
    spans = [
        (secret["start"], secret["value_start"], secret["end"]) for secret in secrets
    ]
    assert spans == [(2, 8, 20), (1, 13, 25)]
    fingerprint = hashlib.sha256(key.encode()).hexdigest()
    assert {(secret["fingerprint"], secret["n_owners"]) for secret in secrets} == {
        (fingerprint, 2)
    }


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    copied, leaked, forked = (
        f"token = '{generate_fake_key(seed, 20)}'" for seed in range(3)
    )
    rows = [(1, copied), (100, copied), (200, copied), (300, "password = changeme")]
    rows += [(doc_id, f"{leaked} {leaked}") for doc_id in range(400, 430)]
    rows += [(doc_id, forked) for doc_id in range(590, 610)]
    actual = collect_by_doc_id(scan(spark, rows))

    def get_verdict_and_counts(doc_id: int) -> tuple:
        secret = actual[doc_id]["secrets"][0]
        return secret["verdict"], secret["n_owners"], secret["n_repositories"]

    assert [get_verdict_and_counts(doc_id) for doc_id in (1, 300, 400, 590)] == [
        ("example", 3, 3),
        ("placeholder", 1, 1),
        ("live", 1, 30),
        ("example", 2, 20),
    ]
    assert (
        actual[300]["secrets"][0]["fingerprint"]
        == hashlib.sha256(b"changeme").hexdigest()
    )


def test_additional_secret_kinds_are_reported_only_when_classified_live(spark):
    secrets = {
        "prefixed": f"glpat-{generate_fake_key(3, 20)}",
        "jwt": f"eyJ{generate_fake_key(4, 12)}.{generate_fake_key(5, 12)}.{generate_fake_key(6, 12)}",
        "url": generate_fake_key(7, 12),
        "random": generate_fake_key(8),
    }
    text = (
        "🚕 {prefixed} {jwt} db://me:{url}@host {random} ".format(**secrets)
        + "ab" * 8
        + "z" * 40
    )
    rows = [(1, text), *((doc_id, generate_fake_key(9)) for doc_id in (100, 200, 300))]
    actual = collect_by_doc_id(scan(spark, rows))
    assert {
        secret["kind"]: text[secret["start"] : secret["end"]]
        for secret in actual[1]["secrets"]
    } == secrets
    assert actual[100]["secrets"] == []


def test_deduplicates_rows_and_handles_empty_input(spark):
    (row,) = scan(
        spark, [(doc_id, "token=abcdef") for doc_id in (1, 1, None)]
    ).collect()
    assert [
        (secret.start, secret.end, secret.n_repositories) for secret in row.secrets
    ] == [(0, 12, 1)]
    assert scan(spark, []).isEmpty()


def test_plan_has_no_python_udfs(spark):
    with patch.object(secret_scan, "materialise", lambda df: df):
        plan = get_query_plan(scan(spark, [(1, "token=abcdef")]))
    assert "regexp_extract_all" in plan and not re.search("Python|Pandas|Arrow", plan)
