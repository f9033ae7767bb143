"""Tests for near-duplicate detection against brute-force pairwise alignment."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, random_words, words_of
from wickline.llm import order_minhash
from wickline.llm.components import find_component_roots
from wickline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wickline.llm.order_minhash import (
    Shingles,
    Similarity,
    has_common_subsequence,
    count_shared_shingles,
)
from wickline.llm.tables import scratch_tables


def lcs_length(left, right):
    row = np.zeros(len(right) + 1, int)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return int(row[-1])


def shingles(text):
    words = words_of((text or "").lower())
    return np.array(
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
    )


def is_near_duplicate(left, right):
    shared = Counter(left.tolist()) & Counter(right.tolist())
    threshold = 4 * (len(left) + len(right))
    return 9 * shared.total() >= threshold and 9 * lcs_length(left, right) >= threshold


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"new{seed}.{i}"] * rng.randint(0, 2)
    return words


def make_near_duplicate_texts():
    """Build clusters around the threshold, an edit chain, reorderings, repeats and edge cases."""
    base = random_words("base", 200)
    boilerplate = random_words("boilerplate", 120)
    variant = apply_random_edits(base, "cousin", 7)
    texts = [apply_random_edits(base, n, 1 + n % 8) for n in range(40)] + [base] * 30
    texts += [apply_random_edits(variant, f"c{n}", 1 + n % 3) for n in range(14)]
    texts += itertools.accumulate(
        range(12),
        lambda acc, n: apply_random_edits(acc, -n, 3),
        initial=random_words(1, 200),
    )
    texts += [boilerplate + random_words(n, 40) for n in range(20)]
    texts += [base[100:] + base[:100], [word.upper() for word in base]]
    texts += [["echo"] * count for count in (100, 110, 200)]
    return [*map(" ".join, texts), None, "", " \n", "a b", "A  b", "a b c"]


@pytest.mark.parametrize("block_texts", [256, 3])
def test_clusters_match_brute_force(spark, block_texts):
    texts = make_near_duplicate_texts()
    sequences = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (src, dst)
        for src, dst in pairs
        if is_near_duplicate(sequences[src], sequences[dst])
    ]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_texts=block_texts
    )
    assert dict(
        clusters_df.select("doc_id", "class_id").collect()
    ) == reference_component_roots(range(len(texts)), edges)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long = random_words("long", 200_000)
    short = random_words("short", 44)
    rows = [
        (1, long),
        (2, apply_random_edits(long, 1, 300)),
        (3, long[:100_000] + random_words("tail", 100_000)),
    ]
    # Sharing 40 of 50 shingles exactly meets the similarity threshold; 40 of 51 falls below it.
    rows += [
        (4, short),
        (5, short + random_words(5, 10)),
        (6, random_words(6, 11) + short),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (7, "same id"),
        (None, "no id"),
    ]
    deduplicated = (
        drop_near_duplicates(documents(spark, rows)).select("doc_id").collect()
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 3, 4, 6, 7, 7, None]
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = random_words(1, 400)
    texts = [
        words,
        apply_random_edits(words, 1, 4),
        words[200:] + words[:200],
        words * 2,
    ]
    high_recall_config = Similarity(miss_chance=1e-99)
    sketches = Shingles.of(pa.array(map(" ".join, texts)), 5).sketches(
        high_recall_config
    )
    _, edited_rate, swapped_rate, doubled_rate = (sketches == sketches[0]).mean(axis=1)
    assert edited_rate > 0.5 and swapped_rate < 0.2 and doubled_rate < 0.15


def test_banded_alignment_is_exact(monkeypatch):
    monkeypatch.setattr(order_minhash, "_STRIP_ROWS", 7)
    monkeypatch.setattr(order_minhash, "_FIRST_SLACK", 2)
    rng = np.random.default_rng(5)
    for _ in range(200):
        left, right = (rng.integers(0, 4, rng.integers(1, 60)) for _ in range(2))
        max_length = lcs_length(left, right)
        assert has_common_subsequence(
            left, right, max_length
        ) and not has_common_subsequence(left, right, max_length + 1)


def test_shared_shingle_counts_respect_multiplicity():
    texts = ["a a a b", "a a c", "b d", "e"]
    unigrams = Shingles.of(pa.array(texts), 1)
    expected = [
        [(Counter(a.split()) & Counter(b.split())).total() for a in texts]
        for b in texts
    ]
    assert (
        count_shared_shingles(unigrams.labelled, np.diff(unigrams.bounds)).tolist()
        == expected
    )


def test_finds_connected_components_spanning_multiple_blocks(spark):
    nodes = random.Random(3).sample(range(40), 40)
    edges = [
        *itertools.pairwise(nodes[:25]),
        *((nodes[39], node) for node in nodes[25:]),
    ]
    with scratch_tables(spark, "test") as materialize:
        edges_df = spark.createDataFrame(edges, "one long, other long")
        roots = dict(
            find_component_roots(edges_df, materialize, block_links=2).collect()
        )
    assert roots == {
        n: root
        for n, root in reference_component_roots(nodes, edges).items()
        if n != root
    }
