"""Tests for language identification against a reference PPM coder and on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import collect_by_doc_id, documents, random_words
from wickline.llm.language import (
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from wickline.llm.queries import language_predictions

TRAINING_TEXTS = {
    lang: [" ".join(random_words(n, 60, lang)) for n in range(8)]
    for lang in ("xa", "xb")
}


def reference_ppm_bits(training_texts, text, order=4):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""

    def extract_ngrams(text):
        padded = b"\xff" * order + text.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in extract_ngrams(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for start in range(order + 1):
            candidates = {
                b: n
                for b, n in context_counts[context[start:]].items()
                if b not in excluded
            }
            if candidates:
                total = sum(candidates.values()) + len(candidates)
                bits -= math.log2(candidates.get(byte, len(candidates)) / total)
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    return train_language_model(
        documents(spark, [*rows, (1, "no label", None), (2, None, "xc")])
    )


def test_code_lengths_match_reference_ppm(model):
    texts = [
        " ".join(random_words(99, 40)),
        " ".join(random_words(99, 40, "xb")),
        "",
        "k",
        "Quiz 🙂 kati",
    ]
    expected = [
        [reference_ppm_bits(corpus, text) for corpus in TRAINING_TEXTS.values()]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"\xff\xff\xff\xff", b"kati", b"?? k", b"????"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
    assert np.exp2(-model.trees["xa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text(spark, model):
    rows = [
        (1, random_words(1, 2_000) + random_words(1, 250_000, "xb")),
        (2, None),
        (3, ""),
        (4, "12 + 3 🙂"),
    ]
    predictions = collect_by_doc_id(identify_languages(documents(spark, rows), model))
    assert (predictions[1].lang_pred, predictions[1].score) == ("xb", 1.0)
    for doc_id in (2, 3, 4):
        assert predictions[doc_id][-3:] == ("und", 0.0, None)


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    predictions = identify_languages(docs, train_language_model(docs)).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("aa", 0.5)] * 2


def test_language_is_undetermined_without_training_labels(spark):
    unlabelled_df = documents(spark, [(1, "some text", None)])
    predictions_df = identify_languages(
        unlabelled_df, train_language_model(unlabelled_df)
    )
    assert predictions_df.first().lang_pred == "und"


def test_filter_relabels_identified_documents_and_drops_others(spark, model):
    rows = [
        (1, random_words(50, 30, "xb"), "xa"),
        (2, random_words(50, 30), None),
        (3, "404"),
        (4, "Привет мир"),
    ]
    docs = documents(spark, rows).withColumn("score", lit("mine"))
    filtered_df = filter_identified_documents(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.select("doc_id", "lang", "score").collect()) == [
        (1, "xb", "mine"),
        (2, "xa", "mine"),
    ]


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        language_predictions(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.lang_pred == row.lang for row in held_out_df.collect()]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.98
