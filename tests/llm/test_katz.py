"""Tests for Katz back-off against an in-memory reference implementation."""

import functools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, words_of
from wickline.llm import katz
from wickline.llm.katz import good_turing_discounts, score_documents, train_katz
from wickline.llm.packing import distinct_records, find_records, look_up, pack, unpack

START, END = " start", " end"


class ReferenceKatz:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(len(context) + 1):
                self.after[context[start:]][word] += 1
        self.frequencies = defaultdict(Counter)
        for context, counts in self.after.items():
            self.frequencies[len(context)].update(counts.values())

    @staticmethod
    def steps(text):
        tokens = [
            START,
            *(word.encode().lower().decode() for word in words_of(text)),
            END,
        ]
        return [
            (tuple(tokens[max(i - 2, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def kept_share(self, context_length, count):
        n = self.frequencies[context_length]
        if count > 5 or n[1] <= 6 * n[6]:
            return 1
        correction = 6 * n[6] / n[1]
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return ratio if 0 < ratio < 1 else 1

    @functools.cache
    def seen_after(self, context):
        counts = self.after[context]
        discounted = {
            word: n * self.kept_share(len(context), n) for word, n in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        return {word: n / total for word, n in discounted.items()}

    def probability(self, context, word):
        seen_probs = self.seen_after(context)
        if word in seen_probs:
            return seen_probs[word]
        leftover_mass = 1 - sum(seen_probs.values())
        if not context:
            return leftover_mass
        normalizer = 1 - sum(
            self.probability(context[1:], seen_word) for seen_word in seen_probs
        )
        return leftover_mass / normalizer * self.probability(context[1:], word)

    def score(self, text):
        ngram_counts = Counter(self.steps(text))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )


def zipf_text(seed):
    """Generate Zipf-distributed text with a hot bigram that would overload a single shard."""
    phrases = ["hot pair", *(f"w{rank}" for rank in range(3000))]
    weights = [1 / rank for rank in range(1, len(phrases) + 1)]
    return " ".join(random.Random(seed).choices(phrases, weights, k=40))


TRAINING_TEXTS = [
    *map(zipf_text, range(60)),
    *["Always the same line"] * 9,
    None,
    "ÉCOLE École",
]
UNSEEN_TEXTS = [
    *map(zipf_text, range(60, 64)),
    *EDGE_CASE_TEXTS,
    "always the other line",
    "a b " * 400_000,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_katz(documents(spark, enumerate(TRAINING_TEXTS)), shard_tokens=250)


def test_scores_match_reference_model(spark, model):
    assert model.lexicon.shards > 8 and len(model.routing.value.hot_keys)
    assert all(discounts[1] > 0 for discounts in model.discounts)
    texts = [*TRAINING_TEXTS, *UNSEEN_TEXTS]
    reference = ReferenceKatz(TRAINING_TEXTS)
    scores = collect_by_doc_id(
        score_documents(documents(spark, enumerate(texts)), model)
    )
    unigrams = reference.after[()]
    assert (model.n_tokens, model.n_words) == (unigrams.total(), len(unigrams))
    for doc_id, text in enumerate(texts):
        counts = np.array([unigrams[word] for _, word in reference.steps(text)])
        base_score = np.log10(
            (counts + 1) / (unigrams.total() + len(unigrams) + 1)
        ).sum()
        expected = (
            doc_id,
            len(counts),
            (counts > 0).sum(),
            base_score,
            reference.score(text),
        )
        assert scores[doc_id] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "context", [(START,), ("hot", "pair"), ("always", "the"), ("new", "hot")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference = ReferenceKatz(TRAINING_TEXTS)
    vocabulary = [*reference.after[()], "unknown"]
    assert sum(
        reference.probability(context, word) for word in vocabulary
    ) == pytest.approx(1)


def test_good_turing_discounts_match_hand_computed_values():
    discounts = good_turing_discounts([0, 120, 40, 20, 12, 8, 5, 0])
    assert discounts == pytest.approx([0, 4 / 9, 2 / 3, 0.8, 8 / 9, 5 / 3, 0])
    assert not good_turing_discounts([0, 6, 1, 1, 1, 1, 1, 0]).any()


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scores_df = score_documents(
        documents(spark, [(1, "a b")]), train_katz(documents(spark, []))
    )
    assert scores_df.collect() == [(1, 3, 0, 0.0, 0.0)]


@pytest.mark.parametrize(
    "values", [[], [0], [255, 1], [70_000, 3], [2**63 - 1, 0], [0.5, -2.0]]
)
def test_packing_round_trip(values):
    packed = pa.table(
        {"values": pack(np.array(values * 2), np.array([0, 1, 1, 2]) * len(values))}
    )
    assert unpack(packed, "values")[0].tolist() == values * 2


def test_distinct_records_sorts_records_too_wide_for_one_key():
    columns = np.random.default_rng(1).choice([0, 7, 2**40], (3, 200))
    indices, ranks = distinct_records(*columns)
    expected_records, expected_ranks = np.unique(columns, axis=1, return_inverse=True)
    assert (columns[:, indices] == expected_records).all() and (
        ranks == expected_ranks
    ).all()


@pytest.mark.parametrize("largest", [9, 2**40])
def test_find_records_handles_narrow_and_wide_composite_keys(largest):
    queries = np.random.default_rng(1).choice([0, 3, 7, largest], (3, 200))
    lookup_table = np.unique(queries[:, :12], axis=1)
    for width, indices in zip((2, 3), find_records(lookup_table, queries), strict=True):
        records = lookup_table[:width].T.tolist()
        query_keys = queries[:width].T.tolist()
        assert indices.tolist() == [
            records.index(x) if x in records else -1 for x in query_keys
        ]


def test_routing_skips_most_lookups_and_spreads_hot_key_across_shards(monkeypatch):
    first, middle, last = np.random.default_rng(1).integers(2, 10**6, (3, 100_000))
    middle[:10_000], last[:10_000] = 2, 3
    ngrams = katz._Ngrams(first, middle, last)
    lookup_sizes = []

    def look_up_spy(keys, *args):
        lookup_sizes.append(len(keys))
        return look_up(keys, *args)

    monkeypatch.setattr(katz, "look_up", look_up_spy)
    shard_sizes = np.bincount(
        katz._ShardRouting(20, ngrams.pair_keys()[:1], np.array([9])).shard_of(ngrams)
    )
    assert len(shard_sizes) == 20 and shard_sizes.max() < 1.1 * shard_sizes.mean()
    assert 10_000 <= sum(lookup_sizes) < 12_000
