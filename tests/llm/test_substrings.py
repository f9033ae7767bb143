"""Test passage deduplication against a brute-force reference that stores every n-gram."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    run_reference_sql,
    words_of,
)
from wickline.llm.queries import repeated_passages
from wickline.llm.queries_sql import REPEATED_PASSAGES
from wickline.llm.substrings import remove_repeated_passages


def reference_dedup_words(texts, window):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        seen.update(ngrams)
    return deduplicated


def patchwork(seed):
    """Generate text mixing random words with slices of shared passages, with irregular whitespace."""
    rng, words = random.Random(seed), []
    for part in range(3):
        start = rng.randrange(30)
        words += random_words(f"{seed}.{part}", rng.randrange(60))
        words += random_words(rng.randrange(3), 120)[
            start : start + rng.randint(45, 90)
        ]
    return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)


@pytest.mark.parametrize("window, bucket_windows", [(50, 1 << 15), (50, 40), (3, 25)])
def test_deduplication_matches_brute_force(spark, window, bucket_windows):
    texts = [*map(patchwork, range(40)), *[patchwork(0)] * 20, *EDGE_CASE_TEXTS]
    texts += ["la " * 9000, "la " * 49, "x " + "la " * 50 + "y"]
    docs_df = documents(spark, enumerate(texts))
    result = collect_by_doc_id(
        remove_repeated_passages(docs_df, window, bucket_windows)
    )
    for doc_id, expected in enumerate(reference_dedup_words(texts, window)):
        row = result[doc_id]
        assert words_of(row.kept_text) == expected
        assert row.n_words == len(words_of(row.text)) == row.n_removed + len(expected)
        assert sum(end - start for start, end in row.removed) == row.n_removed


def test_lowest_doc_id_retains_duplicate_passage(spark):
    passage = " ".join(random_words(1, 50))
    other_passage = " ".join(random_words(2, 50))
    filler = " ".join(random_words(3, 250_000))
    rows = [
        (1, f"{filler} {passage} {passage}"),
        (2, f"Head\n\n{passage} \ttail"),
        (None, passage),
    ]
    rows += [
        (3, f"one {other_passage}"),
        (3, f"two {other_passage}"),
        (4, passage.upper()),
    ]
    result_df = remove_repeated_passages(documents(spark, rows)).where("n_removed > 0")
    assert set(
        result_df.selectExpr("doc_id", "string(removed)", "kept_text").collect()
    ) == {
        (2, "[{1, 51}]", "Head\n\ntail"),
        (None, "[{0, 50}]", ""),
    }


def test_report_matches_reference_sql(spark, sample_dir):
    report = sorted(repeated_passages(spark, sample_dir).collect())
    assert report == run_reference_sql(sample_dir, REPEATED_PASSAGES)
    assert any(0 < row.n_removed < row.n_words for row in report)
