"""Reports that each run one operator on a directory of corpus tables.

Output texts and token lists are reduced to counts and digests, which makes the reports suitable
for auditing a corpus and comparing runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wickline.llm.bpe import load_vocabulary, round_trip_documents
from wickline.llm.chats import format_chats
from wickline.llm.decontamination import find_overlaps
from wickline.llm.katz import score_documents, train_katz
from wickline.llm.language import identify_languages, train_language_model
from wickline.llm.near_duplicates import find_near_duplicates
from wickline.llm.quality import assess_quality, train_fluency_models
from wickline.llm.secret_scan import SECRET_PATTERNS, SecretRules, scan_secrets
from wickline.llm.substrings import remove_repeated_passages
from wickline.llm.tables import read_corpus_table


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document belongs to the fold held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 2, lit(False))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its minimum ``doc_id``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents).select("doc_id", "class_id")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    model = train_language_model(documents.where("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its overlaps with benchmark items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contaminated = (size("overlaps") > 0).alias("contaminated")
    return find_overlaps(*tables).select("doc_id", contaminated, "overlaps")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, and all spans.

    Spans for known patterns cover the whole match, so an assignment's span includes the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(documents, SecretRules(whole_matches=True)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ids_as_text = array_join(col("token_ids").cast("array<string>"), " ")
    return round_trip_documents(documents, load_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality using models trained on texts labeled as high quality."""
    documents = read_corpus_table(spark, data_dir, "documents")
    positive_labels = read_corpus_table(spark, data_dir, "labels").where("quality = 1")
    return assess_quality(documents, train_fluency_models(documents, positive_labels))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping duplicates and prefixes of longer ones."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out one of seven folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_katz(documents.where(~_is_held_out(7)))
    return score_documents(documents, model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
