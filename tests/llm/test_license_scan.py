"""License scanner tests. All notices and wording changes are synthetic."""

import random
import textwrap

import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose
from tripfold.llm.license_scan import LicenseScanner, scan_licenses
from tripfold.llm.license_templates import Template, build_standard_templates

TEMPLATES = build_standard_templates()
FULL_TEXTS = {t.license: t.text for t in TEMPLATES if t.form in ("text", "header")}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES, min_similarity=0.75)


@pytest.mark.parametrize("words_around", [0, 200])
def test_distinguishes_similar_templates(scanner, words_around):
    rng = random.Random(15)
    for template in TEMPLATES:
        notice = textwrap.indent(textwrap.fill(template.text, 50), " * ")
        prefix = generate_prose(rng, words_around)
        matches = scanner.scan(
            f"{prefix}\n{notice}\n{generate_prose(rng, words_around)}"
        )
        assert [
            (match.license, match.start, match.differences) for match in matches
        ] == [(template.license, len(prefix) + 4, [])], template


@pytest.mark.parametrize(
    "notice, name",
    [
        ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("Released under the MIT License.", "MIT"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ],
)
def test_detects_common_notices_after_many_random_prefixes(scanner, notice, name):
    rng = random.Random(17)
    for _ in range(2_000):
        text = f"{generate_prose(rng, rng.randrange(5, 60))}\n{notice}"
        assert [match.license for match in scanner.scan(text)] == [name], text


def test_detects_every_one_line_notice_after_short_prefixes(scanner):
    rng = random.Random(18)
    for template in [t for t in TEMPLATES if t.form in ("statement", "tag")] * 30:
        text = f"{generate_prose(rng, rng.randrange(5, 60))}\n{template.text}."
        actual = [(match.license, match.differences) for match in scanner.scan(text)]
        assert actual == [(template.license, [])], text


def test_compression_ranks_matching_full_text_first(scanner):
    for name in ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0", "MPL-2.0"):
        words = [word.strip('.,:;"()') for word in FULL_TEXTS[name].lower().split()]
        savings, best = scanner.rank(words)[0]
        assert best.template.license == name and savings > 50


def test_reports_wording_differences(scanner):
    modified = (
        FULL_TEXTS["MIT"].replace("and/or sell", "").replace("any person", "no company")
    )
    (match,) = scanner.scan(modified)
    assert match.license == "MIT" and 0.9 < match.similarity < 1
    assert match.differences == [("any person", "no company"), ("and or sell", "")]


def test_detects_all_notices_in_long_block(scanner):
    notices = [
        *FULL_TEXTS.items(),
        ("CC-BY-NC-4.0", "LICENCED under CC BY-NC 4.0."),
    ] * 3
    matches = scanner.scan("\n".join(text for _, text in notices))
    assert [match.license for match in matches] == [name for name, _ in notices]


@pytest.mark.parametrize(
    "text",
    [
        "Her driving license was issued under the old rules, with all seats reserved.",
        "We compared the MIT License with the Apache License, Version 2.0.",
        "This file is not licensed under the MIT License.",
        "# THIS FILE IS NOT\r\n# LICENSED UNDER THE MIT LICENSE.",
        "This file is not yet\nreleased under the MIT License.",
        "Licensed under the GNU General Public License, version 1.",
    ],
)
def test_ignores_mentions_negations_and_unknown_versions(scanner, text):
    assert scanner.scan(text) == []


@pytest.mark.parametrize(
    "text, name",
    [
        ("Do not copy. All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("DO NOT EDIT.\nLicensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("// DO NOT EDIT\n// SPDX-License-Identifier: MIT", "MIT"),
        ("Ready or not\n\nreleased under the ISC License", "ISC"),
    ],
)
def test_negation_scope_ends_at_sentence_boundary(scanner, text, name):
    assert [(match.license, match.differences) for match in scanner.scan(text)] == [
        (name, [])
    ]


def test_negation_is_checked_per_occurrence(scanner):
    negated = "Art is not licensed under CC BY 4.0. "
    affirmed = "Text: Licensed under CC BY 4.0. "
    for text in (negated + affirmed, affirmed + negated):
        assert [match.start for match in scanner.scan(text)] == [text.index("Licensed")]


def test_returns_one_row_per_input_row(spark):
    long_text = f"{generate_prose(random.Random(16), 200_000)} 🚕 Released under the MIT License."
    long_text += " All rights reserved." * 20_000
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "word"), (None, long_text)]
    first, *others = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.findings, row.licenses) for row in others] == [([], [])] * (
        len(rows) - 1
    )
    assert len(first.findings) == 20_001
    assert first.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert (
        long_text[first.findings[0].start : first.findings[0].end]
        == "Released under the MIT License"
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_custom_templates(spark):
    template = Template(
        "LicenseRef-Fleet", "statement", "For use inside the fleet office only"
    )
    docs = documents(spark, [(1, "Note: for use inside the fleet office ONLY.")])
    assert scan_licenses(docs, [template], cues="fleet").first().licenses == [
        template.license
    ]
