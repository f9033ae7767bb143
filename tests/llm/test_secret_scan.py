"""Test secret detection and redaction. All credentials in this file are fake."""

import hashlib
import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_doc_id, documents, random_words
from wickline.llm.queries import secret_findings
from wickline.llm.secret_scan import (
    ALLOW_LIST,
    SecretRules,
    redact_secrets,
    window_entropies,
)

RANDOM_KEY = "q7Zp2LmX9vRt4KcWb8YhN3sJd6FgE1uA"
HEX_KEY = "9f2c41d7b08e63a5c1f49b7e20d8a356"
find = SecretRules().find


@settings(deadline=None, database=None)
@given(st.text("abcdefgh", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window):
    def entropy(substring):
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    expected = [entropy(text[i : i + window]) for i in range(len(text) - window + 1)]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "text, expected",
    [
        ('é🙂 PassWord\' : "hunter22"', [("assign", 16, 24)]),
        ("apikey=abcde api_key=abcdef", [("assign", 21, 27)]),
        ("token=token: abcdefgh", []),
        ("to\N{KELVIN SIGN}en=abcdefgh", []),
        ("AKIA" + "B" * 15 + " AKIA" + "B" * 16, [("access", 20, 40)]),
        ("a" * 23 + " " + "a" * 24, [("hex", 24, 48)]),
        (
            f"secret={HEX_KEY}",
            [("assign", 7, 39), ("hex", 7, 39), ("entropy_hex", 7, 39)],
        ),
        (f"use {HEX_KEY.upper()}", [("entropy_hex", 4, 36)]),
        (f"use {RANDOM_KEY}.", [("entropy_base64", 4, 36)]),
    ],
)
def test_finds_expected_spans(text, expected):
    assert find(text) == expected
    assert SecretRules().find_all(pa.array([text])) == [expected]


def test_sliding_window_locates_key_in_low_entropy_candidate():
    ((kind, start, end),) = find("z" * 200 + RANDOM_KEY + "z" * 200)
    assert kind == "entropy_base64" and 190 <= start <= 200 and 232 <= end <= 242


@pytest.mark.parametrize(
    "harmless",
    [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "quickBrownFoxJumpsOverLazyDog",
    ],
)
def test_allow_list_suppresses_entropy_findings(harmless):
    assert SecretRules(allow_list=()).find(harmless) and not find(harmless)


def test_allow_list_does_not_suppress_known_patterns():
    assert SecretRules(allow_list=(*ALLOW_LIST, HEX_KEY)).find(HEX_KEY) == [
        ("hex", 0, 32)
    ]


def test_redacts_secrets_at_end_of_long_text(spark):
    clean_text = " ".join(random_words(1, 250_000))
    rows = [
        (1, f'{clean_text} token = "{HEX_KEY}" é {RANDOM_KEY}'),
        (2, clean_text),
        (3, None),
    ]
    redacted = collect_by_doc_id(redact_secrets(documents(spark, rows)))
    assert redacted[1].text == f'{clean_text} token = "[SECRET]" é [SECRET]'
    assert (redacted[2].text, redacted[3].text) == (clean_text, "")


def test_report_counts_and_hashes_known_pattern_matches(spark, tmp_path):
    rows = [(1, f"secret={HEX_KEY}"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_doc_id(secret_findings(spark, str(tmp_path)))
    pattern_spans = "assign:0:39,hex:7:39"
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    assert report[1] == (1, 1, 0, 1, digest, f"{pattern_spans},entropy_hex:7:39")
    assert report[2] == (2, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        'é🙂 PassWord\' : "hunter22"': "assign:3:24",
        "apikey=abcde api_key=abcdef": "assign:13:27",
        "my_token: AKIA" + "B" * 16: "assign:3:30,access:10:30",
        "b" * 23 + "apikey=abcdef": "hex:0:24,assign:23:36",
    }
    documents(spark, enumerate(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_doc_id(secret_findings(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected.values()):
        assert report[doc_id].spans == spans
        assert report[doc_id].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
