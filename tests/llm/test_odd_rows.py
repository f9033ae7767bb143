"""Tests for all document operators on nulls, duplicates, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_words
from wickline.llm.bpe import encode_documents, load_vocabulary
from wickline.llm.decontamination import find_overlaps
from wickline.llm.katz import score_documents, train_katz
from wickline.llm.language import identify_languages, train_language_model
from wickline.llm.near_duplicates import find_near_duplicates
from wickline.llm.quality import assess_quality, train_fluency_models
from wickline.llm.secret_scan import scan_secrets
from wickline.llm.substrings import remove_repeated_passages

# Each operator is keyed by the name of one column it adds.
ANNOTATORS = {
    "class_id": find_near_duplicates,
    "lang_pred": lambda docs: identify_languages(docs, train_language_model(docs)),
    "overlaps": lambda docs: find_overlaps(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
    "secrets": scan_secrets,
    "token_ids": lambda docs: encode_documents(docs, load_vocabulary()),
    "kept_text": remove_repeated_passages,
}
OPERATORS = ANNOTATORS | {
    "kept": lambda docs: assess_quality(docs, train_fluency_models(docs)),
    "base_score": lambda docs: score_documents(docs, train_katz(docs)),
}
INTERNAL_COLUMN_NAMES = [
    "id",
    "version",
    "digest",
    "node",
    "bucket",
    "start",
    "words",
    "draw",
    "a.b c",
]


def make_edge_case_documents(spark):
    passage = " ".join(random_words(1, 80))
    rows = [
        (n, text, "xa", "web", 1) for n, text in enumerate([*EDGE_CASE_TEXTS, passage])
    ]
    rows += [(20, passage, "xa", "web", 1)] * 2 + [(20, "same id", "xa", "web", 1)]
    rows += [(None, passage, None, None, None), *[(None,) * 5] * 2]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit(f"my {name}") for name in INTERNAL_COLUMN_NAMES}
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_returns_one_output_row_per_edge_case_row(spark, added):
    docs = make_edge_case_documents(spark)
    result = OPERATORS[added](docs.withColumn(added, lit("stale"))).collect()
    assert len(set(result[0].__fields__)) == len(result[0])
    assert all(row[added] != "stale" for row in result)
    passthrough_columns = docs.columns if added in ANNOTATORS else ["doc_id"]

    def count_occurrences(rows):
        return Counter(tuple(row[name] for name in passthrough_columns) for row in rows)

    assert count_occurrences(result) == count_occurrences(docs.collect())
    assert len({repr(row) for row in result if row.doc_id == 20}) == 2


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows(spark, added):
    result_df = OPERATORS[added](make_edge_case_documents(spark).limit(0))
    assert added in result_df.columns and result_df.collect() == []
