"""Tests for benchmark overlap detection against a brute-force reference. Items are synthetic."""

import itertools
import random

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
)
from wickline.llm import decontamination
from wickline.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps

BENCHMARK_ITEMS = [
    random_words(f"item {n}", length)
    for n, length in enumerate([40, 30, 16, 13, 9, 7, 6])
]


def benchmark(spark, items):
    rows = [(item_id, words and " ".join(words)) for item_id, words in items]
    return spark.createDataFrame(rows, "item_id long, text string")


def overlaps(words, item):
    min_matches = min(13, len(item))
    word_by_pos = dict(enumerate(words))
    for shift in range(-len(item), len(words)):
        matches = [
            pos for pos, word in enumerate(item, shift) if word_by_pos.get(pos) == word
        ]
        if any(
            last - first < 16
            for first, last in zip(matches, matches[min_matches - 1 :])
        ):
            return len(item) >= 7
    return False


def make_contaminated_text(seed):
    """Generate a word list with a benchmark excerpt, using a substitution rate of up to 33%."""
    rng = random.Random(seed)
    rate = rng.choice([0, 0.1, 0.2, 0.33])
    excerpt = rng.choice(BENCHMARK_ITEMS)[rng.choice([0, 0, 3, 18]) :]
    mutated = ["other" if rng.random() < rate else word for word in excerpt]
    return (
        random_words(seed, rng.randrange(3) * 9)
        + mutated
        + random_words(-seed, rng.randrange(3) * 9)
    )


def test_seed_masks_tolerate_all_allowed_substitutions():
    rule = OverlapRule()
    shifted_masks = [
        {shift + k for k, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for shift in range(rule.window - len(mask) + 1)
    ]
    for substitutions in itertools.combinations(
        range(rule.window), rule.window - rule.min_matches
    ):
        assert any(positions.isdisjoint(substitutions) for positions in shifted_masks)


def assert_equals_brute_force(spark):
    texts = [make_contaminated_text(seed) for seed in range(150)]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(BENCHMARK_ITEMS))
    )
    pairs = itertools.product(enumerate(texts), enumerate(BENCHMARK_ITEMS))
    expected = {
        (doc_id, item_id)
        for (doc_id, words), (item_id, item) in pairs
        if overlaps(words, item)
    }
    assert 30 < len(expected) < 120
    assert (
        set(overlaps_df.selectExpr("doc_id", "explode(overlaps.item_id)").collect())
        == expected
    )


def test_overlaps_match_brute_force(spark):
    assert_equals_brute_force(spark)


def test_saturated_seed_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_seed_filter", lambda seeds: np.full(1, -1))
    assert_equals_brute_force(spark)


def test_spans_ignore_case_and_punctuation_at_end_of_long_text(spark):
    quoted = "“" + ", ".join(BENCHMARK_ITEMS[1]).upper() + "”!"
    rows = [
        (1, random_words(1, 250_000) + [quoted]),
        (2, BENCHMARK_ITEMS[0][:20] + ["x"] + BENCHMARK_ITEMS[0][21:]),
    ]
    rows += [(3, None)]
    benchmark_df = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEMS[1]),
            (7, BENCHMARK_ITEMS[1]),
            (None, BENCHMARK_ITEMS[0]),
            (8, None),
        ],
    )
    result = collect_by_doc_id(
        find_overlaps(documents(spark, rows), benchmark_df).drop("text")
    )
    assert result[1].overlaps == [(7, 250_000, 250_030, 30)]
    assert result[2].overlaps == [(None, 0, 40, 39)]
    assert result[3].overlaps == []


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, BENCHMARK_ITEMS[0]]))
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()
