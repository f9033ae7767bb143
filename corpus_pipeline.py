"""Pipeline that converts raw documents into token IDs for language model training.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. The cheap filter runs first. Secret redaction runs
after deduplication and decontamination because both need to compare the original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, size

from wickline.llm.bpe import load_vocabulary, round_trip_documents
from wickline.llm.decontamination import drop_contaminated
from wickline.llm.language import filter_identified_documents, train_language_model
from wickline.llm.near_duplicates import drop_near_duplicates
from wickline.llm.secret_scan import redact_secrets
from wickline.llm.tables import materialize_table, read_corpus_table, scratch_tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled rows, then keep and relabel identified documents.

    Drops null or empty texts, texts without letters, and tied predictions. If no row is labelled,
    no language can be identified and the result is empty. Duplicate rows are preserved.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Documents with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Null text becomes empty."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens.

    ``lossless`` is true if the IDs decode to the original bytes, which holds for all valid UTF-8.
    """
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "lossless": expr("decoded = binary(coalesce(text, ''))"),
    }
    return (
        round_trip_documents(docs, load_vocabulary())
        .withColumns(derived_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "stages") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_table(last_stage(spark, docs, sf_dir), last_name)
