"""Test quality metrics and the n-gram model against pure-Python reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    run_reference_sql,
    words_of,
)
from wickline.llm import quality, tables
from wickline.llm.kneser_ney import (
    OPEN_VOCABULARY_SIZE,
    tokenize_words,
    score_texts,
    train_kneser_ney,
)
from wickline.llm.quality import COUNTS, assess_quality, train_fluency_models
from wickline.llm.queries import quality_verdicts
from wickline.llm.queries_sql import QUALITY_COUNTS
from wickline.session import setting


def reference_quality_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    duplicates = len(lines) - len(set(lines))
    return len(words), sum(map(len, words)), symbols, duplicates, repeated, failed


def trigrams(text):
    tokens = [" start", " start", *words_of(text.lower()), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_perplexity(training_texts, text):
    counts = [
        Counter(
            ngram
            for training_text in training_texts
            for ngram in trigrams(training_text)
        )
    ]
    while len(counts) < 3:
        counts.insert(0, Counter(ngram[1:] for ngram in counts[0]))
    probabilities = [1 / OPEN_VOCABULARY_SIZE] * len(trigrams(text))
    for order, ngram_counts in enumerate(counts, 1):
        n, counts_by_context = Counter(ngram_counts.values()), defaultdict(list)
        ratio = n[1] / (n[1] + 2 * n[2])
        estimates = {k: k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)}
        discount = [
            0,
            *(value if 0 < value < k else k / 2 for k, value in estimates.items()),
        ]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)
        for i, ngram in enumerate(trigram[-order:] for trigram in trigrams(text)):
            if context_counts := counts_by_context[ngram[:-1]]:
                backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
                discounted_count = (
                    ngram_counts[ngram] - discount[min(ngram_counts[ngram], 3)]
                )
                probabilities[i] = (
                    discounted_count + backoff_mass * probabilities[i]
                ) / sum(context_counts)
    return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


def test_perplexity_matches_reference(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .where("lang = 'fr'")
        .collect()
    )
    training_texts = [row.text for row in rows[:100]]
    training_rows = [("own", text) for text in training_texts] + [
        ("other", "unrelated words")
    ]
    model = train_kneser_ney(
        spark.createDataFrame(training_rows, "model string, text string")
    )["own"]
    texts = [training_texts[0], rows[100].text, "", "unrelated words de la"]
    words = tokenize_words(pa.array(texts))
    expected = [reference_perplexity(training_texts, text) for text in texts]
    assert model.perplexities(words.hashes(), words.counts) == pytest.approx(
        expected, rel=1e-5
    )


def overlapping_texts():
    return [
        " ".join(random_words(n, 60) + random_words(f"shared {n // 5}", 4))
        for n in range(80)
    ]


def test_trains_on_all_good_texts_in_large_corpus(spark):
    # A synthetic 100,000-letter word in each text gives an 8 MB corpus with few tokens.
    good_texts = [
        f"{text} {'x' * 100_000}{n}" for n, text in enumerate(overlapping_texts())
    ]
    eval_texts = [good_texts[0], " ".join(random_words("not good", 60))]
    docs_df = documents(spark, enumerate(good_texts + eval_texts))
    models = train_fluency_models(
        docs_df, spark.range(len(good_texts) + 1).toDF("doc_id")
    )
    assessed = collect_by_doc_id(
        assess_quality(documents(spark, enumerate(eval_texts)), models)
    )
    folds = [
        [text for text in good_texts if zlib.crc32(text.encode()) % 2 == fold]
        for fold in (0, 1)
    ]
    for doc_id, text in enumerate(eval_texts):
        expected = max(reference_perplexity(fold, text) for fold in folds)
        assert assessed[doc_id].perplexity == pytest.approx(expected, rel=1e-5)


def shuffle_sizes(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    sizes = {}
    for local_dir in local_dirs:
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_non_training_texts_are_not_shuffled(spark, monkeypatch):
    good_texts = overlapping_texts()
    # 8 MB of synthetic noise that the shuffle cannot compress.
    noise_texts = [random.Random(n).randbytes(20_000).hex() for n in range(200)]
    docs_df = documents(spark, enumerate(good_texts + noise_texts))
    sizes_before = shuffle_sizes(spark)
    monkeypatch.setattr(tables, "_RELEASE_SHUFFLES", "without.effect")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        train_fluency_models(docs_df, spark.range(len(good_texts)).toDF("doc_id"))
    shuffle_bytes = sum(
        size for file, size in shuffle_sizes(spark).items() if file not in sizes_before
    )
    assert 0 < shuffle_bytes < 2_000_000


def test_trains_only_on_good_texts_when_prefilter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "possibly_among", partial(tables.possibly_among, most_cells=1)
    )
    good_texts = overlapping_texts()
    excluded_text = " ".join(random_words("not good", 60))
    # The fragments land in both folds, so training on them would lower the maximum perplexity.
    rows = [
        *enumerate(good_texts),
        *((80 + n, excluded_text.split()[n : n + 4]) for n in range(57)),
    ]
    ids = [*range(80), *range(1000, 1500), 0, 0, None]
    labels_df = spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id int")
    models = train_fluency_models(
        documents(spark, [*rows, (None, excluded_text)]), labels_df
    )
    folds = [
        [text for text in good_texts if zlib.crc32(text.encode()) % 2 == fold]
        for fold in (0, 1)
    ]
    expected = max(reference_perplexity(fold, excluded_text) for fold in folds)
    words = tokenize_words(pa.array([excluded_text]))
    (perplexity,) = models["xa"].perplexities(words.hashes(), words.counts)
    assert perplexity == pytest.approx(expected, rel=1e-5)


def test_near_duplicates_are_not_rejected_as_boilerplate(spark):
    rows = [(n, random_words(n, 150)) for n in range(80)]
    rows += [
        (100 + n, random_words(0, 150) + random_words(100 + n, 20)) for n in range(12)
    ]
    docs_df = documents(spark, rows)
    assert all(
        row.kept
        for row in assess_quality(docs_df, train_fluency_models(docs_df)).collect()
    )


def test_perplexity_is_unaffected_by_sharding_batching_and_replication(spark):
    training_texts = overlapping_texts()
    training_df = documents(spark, enumerate(training_texts)).selectExpr(
        "lang AS model", "text"
    )
    models = train_kneser_ney(training_df, shard_tokens=400)
    texts = [*training_texts[:4], " ".join(random_words("new", 60)), ""]
    docs_df = documents(spark, enumerate(texts))
    docs_df = docs_df.selectExpr(
        "doc_id AS id", "0L AS version", "lang AS model", "text"
    )
    scored = sorted(
        score_texts(docs_df, models, wave_bytes=1200, shard_tokens=4).collect()
    )
    expected = [reference_perplexity(training_texts, text) for text in texts]
    assert models.shards > 8
    assert [row.perplexity for row in scored] == pytest.approx(expected, rel=1e-5)


def test_falls_back_to_count_heuristics_without_models(spark):
    phrase = random_words("nine", 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n a\na\n \n \na\r\n<#> é|é",
        " ".join(random_words(1, 250_000) + phrase * 2),
    ]
    texts += [" ".join(random_words(2, length)) for length in (19, 20)]
    texts += [" ".join(phrase + random_words(3, gap) + phrase) for gap in (41, 42)]
    assessed = collect_by_doc_id(assess_quality(documents(spark, enumerate(texts)), {}))
    for doc_id, text in enumerate(texts):
        counts = reference_quality_counts(text)
        assert assessed[doc_id] == (
            doc_id,
            *counts,
            not counts[-1],
            None,
            None,
            None,
            None,
        )
    assert [assessed[n].kept for n in range(len(texts))[-4:]] == [
        False,
        True,
        False,
        True,
    ]


def test_rejects_perplexity_below_min_or_above_max(spark):
    stock_phrases = [random_words(f"stock phrase {n}", 9) for n in range(5)]
    languages = enumerate(["xa", "xb"] * 80)
    good_rows = [
        (n, random_words(n, 150, lang) + stock_phrases[n % 5], lang)
        for n, lang in languages
    ]
    # Synthetic boilerplate and noise, a wrong language label, and two labels with no model.
    eval_rows = [(200, [word for phrase in stock_phrases for word in phrase])]
    eval_rows += [
        (300, [f"{word}###" for word in random_words(300, 80)]),
        (301, random_words(301, 80, "xb"), "xa"),
    ]
    eval_rows += [
        (302, random_words(302, 80, "xb"), None),
        (303, random_words(303, 80), "zz"),
    ]
    models = train_fluency_models(documents(spark, good_rows))
    assessed = collect_by_doc_id(
        assess_quality(documents(spark, good_rows + eval_rows), models)
    )
    assert all(assessed[doc_id].kept for doc_id in (*range(160), 302, 303))
    assert (assessed[302].model_lang, assessed[303].model_lang) == ("xb", "xa")
    assert (
        assessed[200].perplexity < assessed[200].min_perplexity
        and not assessed[200].kept
    )
    for row in (assessed[300], assessed[301]):
        assert (
            row.perplexity > row.max_perplexity and not row.kept and not row.base_failed
        )


def test_report_matches_reference_sql_and_labels(spark, sample_dir):
    report_df = quality_verdicts(spark, sample_dir)
    counts = report_df.select("doc_id", *COUNTS).collect()
    assert sorted(counts) == run_reference_sql(sample_dir, QUALITY_COUNTS)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_df = report_df.where("NOT base_failed").join(labels_df, "doc_id")
    keep_rates = dict(labeled_df.toPandas().groupby("quality").kept.mean())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1
