"""Detect and redact credentials using regex patterns and Shannon entropy.

The entropy scan treats every long run of one character class as a candidate and slides a window
over it. A window whose entropy reaches the threshold for that class is flagged as a secret, unless
the candidate matches the allow-list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm.blocks import annotate_blocks, sanitized_text

PLACEHOLDER = "[SECRET]"


class SecretPattern(NamedTuple):
    """A regex for a known secret format, with the secret's capture group and minimum length."""

    kind: str
    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """A key encoding alphabet, with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        return f"[{self.alphabet}]{{{self.window},}}"


class SecretSpan(NamedTuple):
    """The location of a secret as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


_ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, 2, 6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)
# Random windows average 3.5, 3.9 and 4.2 bits in these classes. Words and names score lower.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 24, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.8),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 4.1),
)
# Known high-entropy false positives: numbers, UUIDs, integrity digests, alphabet sequences,
# documentation samples, and identifiers or paths made of words.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)abcdefghijklmnop|0123456789abcdef",
    r"(?i)example|placeholder",
    r"^[/_-]*([A-Z]?[a-z]{2,20}(?![a-z])[/_-]*){3,}$",
)


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, in O(1) per step.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``. Each
    step changes two counts, so only two terms of the sum need updating.
    """
    terms = [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for index, incoming in enumerate(candidate):
        if index >= window:
            outgoing = candidate[index - window]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if index >= window - 1:
            yield math.log2(window) - total / window


def _find_high_entropy_spans(candidate: str, rule: CharacterClass) -> list[list[int]]:
    """Merge high-entropy windows into spans, absorbing gaps and edges shorter than a window."""
    spans: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(candidate, rule.window)):
        if entropy < rule.min_entropy - 1e-9:
            continue
        if not spans or start - spans[-1][1] >= rule.window:
            spans.append([start if start >= rule.window else 0, 0])
        spans[-1][1] = start + rule.window
    if spans and len(candidate) - spans[-1][1] < rule.window:
        spans[-1][1] = len(candidate)
    return spans


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The allow-list suppresses entropy findings, never pattern matches.

    A pattern in ``shapes`` reports the span of its capture group, which is the part to redact. With
    ``whole_matches`` it reports the full match, so an assignment's span starts at its keyword.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def find(self, text: str) -> list[SecretSpan]:
        """Return secrets sorted by start offset, then rule order. Different kinds may overlap."""
        findings = [
            SecretSpan(rule.kind, *match.span(0 if self.whole_matches else rule.group))
            for rule in self.shapes
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        findings += [
            SecretSpan(rule.kind, match.start() + start, match.start() + end)
            for rule in self.classes
            for match in re.finditer(rule.pattern, text)
            if not any(re.search(allowed, match[0]) for allowed in self.allow_list)
            for start, end in _find_high_entropy_spans(match[0], rule)
        ]
        return sorted(findings, key=lambda secret: secret.start)

    def find_all(self, texts: pa.Array) -> list[list[SecretSpan]]:
        """Return the secrets in each text, prefiltering the texts with one combined regex."""
        combined_pattern = "|".join(
            rule.pattern for rule in (*self.shapes, *self.classes)
        )
        has_match = pc.match_substring_regex(texts, combined_pattern).to_pylist()
        return [
            self.find(texts[row].as_py()) if hit else []
            for row, hit in enumerate(has_match)
        ]


def scan_secrets(documents: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add a ``secrets`` array column with the ``kind``, ``start`` and ``end`` of each finding.

    Null or empty text yields an empty array. Runs in time linear in text length, with no shuffle.
    Duplicate rows and other columns are preserved; an existing ``secrets`` column is replaced.
    """
    return annotate_blocks(
        documents,
        lambda block: {"secrets": rules.find_all(block["text"])},
        "secrets array<struct<kind string, start long, end long>>",
        sanitized_text(),
    )


def redact_secrets(
    documents: DataFrame,
    rules: SecretRules = SecretRules(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with the placeholder, merging overlapping secrets.

    All rows and other columns are preserved. Null text becomes an empty string.
    """

    def redact_text(text: str, secrets: list[SecretSpan]) -> str:
        parts, cursor = [], 0
        for secret in secrets:
            if secret.start >= cursor:
                parts += [text[cursor : secret.start], placeholder]
            cursor = max(cursor, secret.end)
        return "".join([*parts, text[cursor:]])

    def redact_block(block: pa.RecordBatch) -> dict:
        texts = block["text"]
        return {
            "text": list(map(redact_text, texts.to_pylist(), rules.find_all(texts)))
        }

    return annotate_blocks(documents, redact_block, "text string", sanitized_text())
