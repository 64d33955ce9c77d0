"""Licence detection using conditional compression.

The text around licence keywords is compressed with each template as a raw zstandard dictionary. A
template that saves many bytes has much wording in common with it, however the lines are wrapped or
commented. The saving is only used to rank the templates, as that of a one-line notice can be lost
in compression noise. Each template with enough word overlap is then diffed against the text word by
word, which distinguishes similar licences and shows what was changed.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.llm.corpus import select_texts
from tripfold.llm.license_templates import Template, build_standard_templates
from tripfold.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    iter_rows,
    slice_batches,
)

# Every template contains a keyword, and every template word is within _MARGIN_CHARS of one.
LICENSE_KEYWORD_PATTERN = "licen|copyright|reserved|released|permission|distribut|warrant|liab|commercial|software"
_MARGIN_CHARS = 300
_WORD = re.compile(r"[^\W_]+")
_SENTENCE_END = re.compile(r"[.!?;…。！？；]")

_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_LAZY,
    window_log=17,
    hash_log=12,
    chain_log=12,
    search_log=4,
    min_match=4,
)


class Finding(NamedTuple):
    """A licence match at code points ``[start, end)``, with its differences from the template."""

    start: int
    end: int
    license: str
    form: str
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]


_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "license": pa.string(),
        "form": pa.string(),
        "saved_bytes": pa.int32(),
        "similarity": pa.float64(),
        "differences": pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        ),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_similarity: float = 0.75,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, ``findings`` and distinct ``licenses`` for every row, regardless of id.

    A :class:`Finding` requires the template's essential phrases and a word-level similarity of at
    least ``min_similarity``, ignoring case and punctuation. Overlapping matches are resolved by
    matching words minus differing words, with ties broken by compression rank. Null and empty texts
    yield empty lists. Custom templates need ``cues``, a regex matching keywords that they contain.

    No shuffle is needed, and only texts that match ``cues`` are sent from the JVM to Python.
    """
    templates = list(build_standard_templates() if templates is None else templates)

    def scan_batches(batches: Batches) -> Batches:
        scanner = LicenseScanner(templates, min_similarity, cues)
        for batch in slice_batches(batches, 4 << 20):
            rows = [(doc_id, scanner.scan(text)) for doc_id, text in iter_rows([batch])]
            yield rows_to_batch(rows, _SCAN_RESULT_SCHEMA)

    text = F.col("text")
    masked_docs = select_texts(docs).withColumn(
        "text", F.when(text.rlike(f"(?i){cues}"), text).otherwise("")
    )
    licenses = F.array_sort(F.array_distinct("findings.license"))
    return map_batches(masked_docs, scan_batches, _SCAN_RESULT_SCHEMA).withColumn(
        "licenses", licenses
    )


class LicenseScanner:
    """Matches text against licence templates, using each template as a compression dictionary."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_similarity: float,
        cues: str = LICENSE_KEYWORD_PATTERN,
    ):
        self._plain = zstandard.ZstdCompressor(compression_params=_COMPRESSION_PARAMS)
        self._wordings = [_Wording(template, self._plain) for template in templates]
        self._min_similarity = min_similarity
        self._cues = re.compile(cues, re.IGNORECASE)
        self._stride = 2 * max(
            (len(wording.words) for wording in self._wordings), default=1
        )

    def scan(self, text: str) -> list[Finding]:
        """Return non-overlapping findings, ordered by position."""
        findings = []
        for start, end in self._blocks(text):
            tokens = list(_WORD.finditer(text, start, end))
            for finding in self._scan_block(
                [_normalize_spelling(token[0]) for token in tokens]
            ):
                if _is_negated(
                    text, tokens[max(0, finding.start - 2) : finding.start + 1]
                ):
                    continue
                start = tokens[finding.start].start()
                end = tokens[finding.end - 1].end()
                findings.append(finding._replace(start=start, end=end))
        return findings

    def rank(self, words: list[str]) -> list[tuple[int, "_Wording"]]:
        """Rank all templates by bytes saved, weighted by the saving relative to template size."""
        block = " ".join(words).encode()
        # Padding keeps zstandard from storing a very short block uncompressed.
        block += bytes(32)
        baseline_size = len(self._plain.compress(block))
        savings = (
            (baseline_size - len(w.compressor.compress(block)), w)
            for w in self._wordings
        )
        return sorted(
            savings, key=lambda entry: -entry[0] * abs(entry[0]) / entry[1].size
        )

    def _blocks(self, text: str) -> list[list[int]]:
        blocks = []
        for keyword in self._cues.finditer(text):
            start = max(0, keyword.start() - _MARGIN_CHARS)
            end = keyword.end() + _MARGIN_CHARS
            if blocks and start <= blocks[-1][1]:
                blocks[-1][1] = end
            else:
                blocks.append([start, end])
        return blocks

    def _scan_block(self, words: list[str]) -> Iterator[Finding]:
        """Scan with a sliding window, deferring matches that start in its second half."""
        start = 0
        while start < len(words):
            end = min(start + 2 * self._stride, len(words))
            cutoff = end if end == len(words) else start + self._stride
            findings = self._scan_window(words, start, end)
            findings = [finding for finding in findings if finding.start < cutoff]
            yield from findings
            start = max([cutoff, *(finding.end for finding in findings)])

    def _scan_window(self, words: list[str], start: int, end: int) -> list[Finding]:
        """Find the best match and all its exact repeats, then search the gaps between them."""
        findings, pending = [], [(start, end)]
        while pending:
            start, end = pending.pop()
            if not (best := self._best(words[start:end])):
                continue
            matched_words = words[start + best.start : start + best.end]
            for pos in range(start, end - len(matched_words) + 1):
                if (
                    pos >= start
                    and words[pos : pos + len(matched_words)] == matched_words
                ):
                    pending.append((start, pos))
                    start = pos + len(matched_words)
                    findings.append(best._replace(start=pos, end=start))
            pending.append((start, end))
        return sorted(findings)

    def _best(self, words: list[str]) -> Finding | None:
        if not self._cues.search(" ".join(words)):
            return None
        padded_text = _join_with_padding(words)
        word_counts = Counter(words)
        matches = []
        for saved_bytes, wording in self.rank(words):
            if not wording.can_reach(self._min_similarity, padded_text, word_counts):
                continue
            score, finding = wording.compare(words, saved_bytes)
            if finding and finding.similarity >= self._min_similarity:
                matches.append((score, finding))
        return max(matches, key=lambda entry: entry[0])[1] if matches else None


class _Wording:
    def __init__(self, template: Template, base_compressor: zstandard.ZstdCompressor):
        self.template = template
        self.words = _words(template.text)
        self._counts = Counter(self.words)
        self._essential = [
            _join_with_padding(_words(phrase)) for phrase in template.essential
        ]
        content = " ".join(self.words).encode()
        self.size = len(base_compressor.compress(content)) - len(
            base_compressor.compress(b"")
        )
        # The last eight bytes of a dictionary are never matched.
        dictionary = zstandard.ZstdCompressionDict(
            b" " + content + b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=_COMPRESSION_PARAMS)
        self.compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=_COMPRESSION_PARAMS
        )

    def can_reach(
        self, min_similarity: float, padded_text: str, word_counts: Counter
    ) -> bool:
        """Check for the essential phrases and enough word overlap, an upper bound on similarity."""
        if not self._has_essentials(padded_text):
            return False
        overlap = (self._counts & word_counts).total()
        return overlap > 0 and overlap / len(self.words) >= min_similarity

    def compare(self, words: list[str], saved_bytes: int) -> tuple[int, Finding | None]:
        """Return the score (matching minus differing words) and the finding, with word offsets."""
        runs = self._equal_runs(words)
        if not runs:
            return 0, None
        start, end = runs[0][1], runs[-1][1] + runs[-1][2]
        if not self._has_essentials(_join_with_padding(words[start:end])):
            return 0, None
        anchors = [(0, start, 0), *runs, (len(self.words), end, 0)]
        gaps = [
            (self.words[i + size : next_i], words[j + size : next_j])
            for (i, j, size), (next_i, next_j, _) in pairwise(anchors)
        ]
        n_matching = sum(size for _, _, size in runs)
        n_differing = sum(max(map(len, gap)) for gap in gaps)
        differences = [
            (" ".join(expected), " ".join(found))
            for expected, found in gaps
            if expected or found
        ]
        license = self.template.license
        form = self.template.form
        similarity = n_matching / (n_matching + n_differing)
        return n_matching - n_differing, Finding(
            start, end, license, form, saved_bytes, similarity, differences
        )

    def _has_essentials(self, padded_text: str) -> bool:
        return all(phrase in padded_text for phrase in self._essential)

    def _equal_runs(self, words: list[str]) -> list[tuple[int, int, int]]:
        """Return the runs of matching words, dropping spurious leading and trailing matches."""
        runs = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).get_matching_blocks()[:-1]

        def count_insertions(left, right) -> int:
            return (right.b - left.b) - (right.a - left.a)

        while len(runs) > 1 and count_insertions(runs[0], runs[1]) > 2 * runs[0].size:
            del runs[0]
        while (
            len(runs) > 1 and count_insertions(runs[-2], runs[-1]) > 2 * runs[-1].size
        ):
            del runs[-1]
        return runs


def _is_negated(text: str, tokens: list[re.Match]) -> bool:
    """Return whether "not" precedes the last token in the same sentence.

    Lines may be wrapped anywhere, so a single line break ends a sentence only before an uppercase
    letter, and never right after the "not".
    """
    for right, left in pairwise(reversed(tokens)):
        gap = text[left.end() : right.start()]
        line_breaks = len(f"{gap} ".splitlines()) - 1
        if _SENTENCE_END.search(gap) or line_breaks > 1:
            return False
        if left[0].lower() == "not":
            return True
        if line_breaks and right[0][0].isupper():
            return False
    return False


def _words(text: str) -> list[str]:
    return [_normalize_spelling(word) for word in _WORD.findall(text)]


def _normalize_spelling(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _join_with_padding(words: list[str]) -> str:
    return f" {' '.join(words)} "
