"""Tests for message decoding. All payloads are synthetic, and most are deliberately corrupted."""

import json
import math
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests import by_hand
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import event, create_df, message, build_payload
from tripfold.analytics.messages import parse_attribute_times, profile_payload_keys
from tripfold.functions import json_text
from tripfold.operators.decoding import (
    PAYLOAD_KEYS,
    decode_messages,
    get_events_or_fail,
)
from tripfold.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA

SAMPLE_EVENT = event(1, "ride", 60.48098)
VALID_PAYLOAD = build_payload(SAMPLE_EVENT)
# The layout that meters usually emit, which the decoder parses on a fast path.
CANONICAL_PAYLOAD = json.dumps(
    {key: json.loads(VALID_PAYLOAD)[key] for key in PAYLOAD_KEYS}, separators=",:"
)

TIMESTAMPS = {
    "2020-03-27T21:32:51.48098-04:00": "2020-03-28 01:32:51.48098",
    "2020-03-27T21:32:51-04:00": "2020-03-28 01:32:51",
    "2020-03-27t21:32:51Z": "2020-03-27 21:32:51",
    "2020-03-27T21:32:51.5+0530": "2020-03-27 16:02:51.5",
    "2020-03-27T21:32:51+05:30:15": "2020-03-27 16:02:36",
    "2020-03-27T21:32:51-003015": "2020-03-27 22:03:06",
    "2020-03-27T21:32:51+23:59": "2020-03-26 21:33:51",
    "2020-3-7T1:2:3Z": "2020-03-07 01:02:03",
    "2024-02-29T23:59:59.999999Z": "2024-02-29 23:59:59.999999",
    "2024-03-10T02:30:00Z": "2024-03-10 02:30:00",
    "1969-12-31T23:59:59.5Z": "1969-12-31 23:59:59.5",
    "0001-01-01T00:00:00Z": "0001-01-01 00:00:00",
    "2020-03-27T21:32:51": None,
    "2020-03-27T21:32:51z": None,
    "2020-03-27T21:32:51-04": None,
    "2020-03-27T21:32:51+24:00": None,
    "2020-03-27T21:32:51+05:60": None,
    "2020-03-27T21:32:51+05:3015": None,
    "2020-03-27 21:32:51Z": None,
    "2020-03-27T21:32:51.1234567Z": None,
    "2020-03-27T21:32:51.Z": None,
    "2020-03-27T24:00:00Z": None,
    "2020-03-27T21:32:60Z": None,
    "2020-03-27T21:32:51Z\n": None,
    " 2020-03-27T21:32:51Z": None,
    "２０２０-03-27T21:32:51Z": None,
    "2020-02-30T00:00:00Z": None,
    "2023-02-29T00:00:00Z": None,
    "2020-13-01T00:00:00Z": None,
    "0000-01-01T00:00:00Z": None,
    "": None,
    None: None,
}


def build_payload_with_member(member: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {member}}}"


PAYLOADS = {
    VALID_PAYLOAD: None,
    f" \n\t{VALID_PAYLOAD}\r\n": None,
    build_payload(SAMPLE_EVENT, extra={"ride_id": None, "timestamp": "boot"}): None,
    build_payload(SAMPLE_EVENT, meter_reading=None, ride_status=None): None,
    build_payload(SAMPLE_EVENT, meter_reading=9, latitude=10**25): None,
    build_payload(SAMPLE_EVENT, ride_id=""): None,
    build_payload(SAMPLE_EVENT, ride_id="70021", ride_status='{"code":2}'): None,
    '{"ride_id": {"a": {"k": 1, "k": 2}, "b": 1}, ' + VALID_PAYLOAD[1:]: None,
    build_payload_with_member('"latitude": 1e999, "point_idx": -0'): None,
    build_payload(SAMPLE_EVENT, point_idx=2**63 - 1): None,
    VALID_PAYLOAD.replace('"ride_id"', '"ride\\u005fid"'): None,
    '{"point_idx": "first", ' + VALID_PAYLOAD[1:]: None,
    build_payload_with_member('"extra": {"k": 1, "k": 2}'): None,
    build_payload_with_member('"seal": "x", "broken": 1, "items": []'): None,
    build_payload(SAMPLE_EVENT, ride_status='"\\' * 20_000): None,
    build_payload(SAMPLE_EVENT, ride_status='"\\' * 20_000)[:60_000]: "malformed_json",
    CANONICAL_PAYLOAD: None,
    json.dumps(json.loads(CANONICAL_PAYLOAD), indent=2): None,
    CANONICAL_PAYLOAD.replace("37.3", "null").replace("0.5", "5E-1"): None,
    CANONICAL_PAYLOAD.replace('"ride"', '"$1, \u2028null "'): None,
    CANONICAL_PAYLOAD.replace('"ride"', "7"): "bad_type",
    CANONICAL_PAYLOAD.replace('"point_idx":1', '"point_idx":1.0'): "bad_type",
    CANONICAL_PAYLOAD.replace("37.3", '"37.3"'): "bad_type",
    CANONICAL_PAYLOAD.replace('"ride"', "null"): "null_key",
    CANONICAL_PAYLOAD.replace('"ride"', '"ri\nde"'): "malformed_json",
    CANONICAL_PAYLOAD + "\u00a0": "malformed_json",
    build_payload_with_member("7: 1"): "malformed_json",
    build_payload_with_member("null : 1"): "malformed_json",
    build_payload_with_member('"extra": "\\null'): "malformed_json",
    f'{VALID_PAYLOAD},{{"seal":""}}]}}': "malformed_json",
    None: "malformed_json",
    "": "malformed_json",
    "null": "malformed_json",
    VALID_PAYLOAD[:-1]: "malformed_json",
    f"[{VALID_PAYLOAD}]": "malformed_json",
    VALID_PAYLOAD + VALID_PAYLOAD: "malformed_json",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "malformed_json",
    VALID_PAYLOAD + "]}": "malformed_json",
    VALID_PAYLOAD + " over": "malformed_json",
    VALID_PAYLOAD.replace('"', "'"): "malformed_json",
    build_payload_with_member(""): "malformed_json",
    build_payload_with_member('"extra": NaN'): "malformed_json",
    build_payload_with_member('"extra": "a\tb"'): "malformed_json",
    build_payload_with_member('"extra": 01'): "malformed_json",
    build_payload(SAMPLE_EVENT, latitude=math.inf): "malformed_json",
    "{}": "missing_field",
    VALID_PAYLOAD.replace("latitude", "LATITUDE"): "missing_field",
    build_payload(SAMPLE_EVENT, timestamp=None): "bad_timestamp",
    build_payload(SAMPLE_EVENT, timestamp=1709936012, ride_id=None): "bad_timestamp",
    build_payload(SAMPLE_EVENT, passenger_count="7"): "bad_type",
    build_payload(SAMPLE_EVENT, passenger_count=1.0, ride_id=None): "bad_type",
    build_payload(SAMPLE_EVENT, point_idx=2**63): "bad_type",
    build_payload(SAMPLE_EVENT, point_idx=True): "bad_type",
    build_payload(SAMPLE_EVENT, latitude="NaN"): "bad_type",
    build_payload(SAMPLE_EVENT, latitude=""): "bad_type",
    build_payload(SAMPLE_EVENT, ride_id=70021): "bad_type",
    build_payload(SAMPLE_EVENT, ride_status=False): "bad_type",
    build_payload_with_member('"ride_id": -1e999'): "bad_type",
    build_payload_with_member('"point_idx": 1e2'): "bad_type",
    build_payload_with_member('"latitude": "last"'): "bad_type",
    build_payload_with_member('"ride_status": {"k": 1, "k": 2}'): "bad_type",
    build_payload(SAMPLE_EVENT, ride_id=None): "null_key",
    build_payload_with_member('"ride_id": null'): "null_key",
}


def create_messages_df(spark, column: str, values):
    rows = [
        message(SAMPLE_EVENT, arrival_seq=seq, **{column: value})
        for seq, value in enumerate(values)
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)


def generate_mutations(text: str, tokens: list[str], count: int) -> list[str]:
    """Return copies of the text with up to three short substrings replaced by random tokens."""
    rng, mutations = random.Random(1), []
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:start]
                + rng.choice(tokens)
                + mutated[start + rng.choice([0, 0, 1, 1, 3]) :]
            )
        mutations.append(mutated)
    return mutations


def generate_corrupted_payloads() -> list[str]:
    tokens = [
        *"{}[]\",:\\ \t'-.e0179",
        "",
        "null",
        "true",
        "é",
        '"k":',
        "\\n",
        "NaN",
        "/**/",
    ]
    original = build_payload_with_member(
        '"extra": [1, {"k": "v"}], "point_idx": 2, "flag": false'
    )
    return generate_mutations(original, tokens, 20_000) + generate_mutations(
        CANONICAL_PAYLOAD, tokens, 20_000
    )


def test_parses_only_supported_timestamp_formats(spark):
    parsed = collect_rows(
        parse_attribute_times(create_messages_df(spark, "ts_attribute", TIMESTAMPS))
    )
    for (text, utc), row in zip(TIMESTAMPS.items(), parsed):
        instant = utc and datetime.fromisoformat(f"{utc}+00:00")
        expected = (utc is not None, instant, instant and instant.date())
        assert (row["is_valid"], row["event_time"], row["event_date"]) == expected, text


def test_fuzzed_timestamps_match_reference_parser(spark):
    tokens = [*"0123459:-+.TZ ", ""]
    texts = generate_mutations("2024-02-29T19:05:07.43-05:00", tokens, 4_000)
    texts += generate_mutations("2024-3-9T0:7:2+053015", tokens, 4_000)
    parsed = collect_rows(
        parse_attribute_times(create_messages_df(spark, "ts_attribute", texts))
    )
    assert sum(row["is_valid"] for row in parsed) > 500
    for text, row in zip(texts, parsed):
        assert row["event_time"] == by_hand.parse_timestamp(text), text


def test_assigns_first_applicable_reject_reason(spark):
    decoded = collect_rows(
        decode_messages(create_messages_df(spark, "payload", PAYLOADS))
    )
    assert {row["payload"]: row["reject_reason"] for row in decoded} == PAYLOADS


def test_fuzzed_payloads_match_reference_decoder(spark):
    payloads = [*PAYLOADS, *generate_corrupted_payloads()]
    for row in collect_rows(
        decode_messages(create_messages_df(spark, "payload", payloads))
    ):
        actual = row["reject_reason"] or {
            name: row[name] for name in EVENT_SCHEMA.names
        }
        assert actual == by_hand.decode(row["payload"]), row["payload"]


def test_validates_deeply_nested_values_and_long_keys(spark):
    def build_nested_json(leaf: str, depth: int = 600) -> str:
        return '[0, {"k]": ' * depth + leaf + "}]" * depth

    long_key = 'k\\"é' * 14_000
    expected_reasons = {
        build_payload_with_member(f'"extra": {build_nested_json("[]")}'): None,
        build_payload_with_member(f'"extra": {"[" * 3_000}{"]" * 3_000}'): None,
        build_payload_with_member(f'"{long_key}": 1'): None,
        build_payload_with_member(f'"extra": {{"{long_key}": "{long_key}"}}'): None,
        build_payload(SAMPLE_EVENT, point_idx="@").replace(
            '"@"', build_nested_json("1")
        ): "bad_type",
        build_payload_with_member(
            f'"extra": {build_nested_json("[1,]")}'
        ): "malformed_json",
        build_payload_with_member(
            f'"extra": {build_nested_json("{[]: 1}")}'
        ): "malformed_json",
        build_payload_with_member(
            f'"extra": {build_nested_json("1")}]'
        ): "malformed_json",
        build_payload_with_member(
            '"extra": ' + build_nested_json('"\\q"')
        ): "malformed_json",
        build_payload_with_member(f'"{long_key}\\q": 1'): "malformed_json",
    }
    messages_df = create_messages_df(spark, "payload", expected_reasons)
    assert [row.reject_reason for row in decode_messages(messages_df).collect()] == [
        *expected_reasons.values()
    ]
    profile_rows = profile_payload_keys(messages_df).collect()
    profile = {(row.field_name, row.json_type): row.messages for row in profile_rows}
    assert (profile['k"é' * 14_000, "number"], profile["extra", "array"]) == (1, 2)


def test_flattening_and_long_key_rewriting_preserve_decode_results(spark, monkeypatch):
    monkeypatch.setattr(json_text, "_SAFE_DEPTH", 1)
    monkeypatch.setattr(json_text, "_SAFE_KEY_CHARS", 20)
    corrupted = (
        text.replace("extra", "extra" * 5)
        for text in generate_corrupted_payloads()[:3_000]
    )
    for row in collect_rows(
        decode_messages(create_messages_df(spark, "payload", [*PAYLOADS, *corrupted]))
    ):
        actual = row["reject_reason"] or {
            name: row[name] for name in EVENT_SCHEMA.names
        }
        assert actual == by_hand.decode(row["payload"]), row["payload"]


def test_decoding_preserves_values(spark):
    edge_case_event = SAMPLE_EVENT | {
        "ride_id": ' Fährt "🚕"\n',
        "meter_reading": -0.0,
        "ride_status": "x" * 70_000,
    }
    (row,) = collect_rows(
        decode_messages(
            create_df(spark, [message(edge_case_event)], MESSAGE_SCHEMA)
        ).select(*edge_case_event)
    )
    assert row == edge_case_event
    assert math.copysign(1, row["meter_reading"]) == -1


def test_strict_decoding_raises_on_rejected_message(spark):
    valid_df = get_events_or_fail(
        decode_messages(
            create_messages_df(spark, "payload", [VALID_PAYLOAD, VALID_PAYLOAD])
        )
    )
    assert valid_df.count() == 2
    with pytest.raises(PySparkException, match="message 1 was refused: missing_field"):
        get_events_or_fail(
            decode_messages(create_messages_df(spark, "payload", [VALID_PAYLOAD, "{}"]))
        ).count()


def test_key_profile_matches_json_module(spark):
    payloads = [*PAYLOADS, *generate_corrupted_payloads()]
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (key, json_types.get(type(value), "number"))
        for payload in payloads
        if by_hand.decode(payload) != "malformed_json"
        for key, value in json.loads(payload).items()
    )
    profile_df = profile_payload_keys(create_messages_df(spark, "payload", payloads))
    assert_same_rows(
        collect_rows(profile_df.select("field_name", "json_type", "messages")),
        [
            {"field_name": k, "json_type": json_type, "messages": n}
            for (k, json_type), n in expected.items()
        ],
    )
