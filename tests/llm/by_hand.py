"""Simple, unoptimized reference implementations of the operators."""

import base64
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import tiktoken

from tripfold.llm.byte_bpe import SPLIT_PATTERN

Texts = dict[int, str | None]


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[offset:] for offset in range(width))))


def jaccard_components(
    texts: Texts, width: int, threshold: str
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, component id and link count by comparing all pairs."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    components, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for left, right in combinations(texts, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in texts
    }


def remove_repeated_substrings(
    texts: Texts, window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's removed spans and remaining bytes by tracking every window seen."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def find_base_secrets(text: str | None) -> list[str]:
    """Return ``kind:start:end`` for each secret of a base kind, sorted by start, then rule order."""
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    findings = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in findings]


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
