"""Filter documents using count-based heuristics and n-gram perplexity.

Perplexity far above the norm for a language indicates noise, and perplexity far below it indicates
boilerplate. Each language therefore gets an accepted band around its median in the corpus.

A model assigns low perplexity to its own training texts and their duplicates. To avoid this
leakage, each language has two models, trained on folds with no near duplicates in common, and a
text gets the higher of the two perplexities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    log10,
    struct,
    when,
    xxhash64,
)

from wickline.llm.arrays import span_mask, mix64, row_sums, run_starts
from wickline.llm.blocks import map_blocks, sanitized_text
from wickline.llm.components import find_component_roots, with_root
from wickline.llm.kneser_ney import ORDER, NgramModels, score_texts, train_kneser_ney
from wickline.llm.order_minhash import Shingles, Similarity
from wickline.llm.tables import (
    DOCUMENT_KEY,
    document_join_key,
    materialize_table,
    possibly_among,
    scratch_tables,
)
from wickline.llm.words import TokenizedTexts, window_hashes

BAND_RATIO = 10.0
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Single-shingle sketches would connect most texts in a large corpus through common phrases.
_ALIKE = Similarity(threshold=0.5, sketch_shingles=3, miss_chance=0.01)


def train_fluency_models(
    documents: DataFrame, train_ids: DataFrame | None = None, order: int = ORDER
) -> NgramModels:
    """Train models per ``lang`` on documents whose ``doc_id`` is in ``train_ids`` (default: all).

    Texts are deduplicated within each language, and empty texts are skipped. The models are stored
    as partitioned tables, so there is no limit on their size.
    """
    texts = _with_document_key(documents).where("lang IS NOT NULL AND text != ''")
    with scratch_tables(documents.sparkSession, "good") as store:
        if train_ids is not None:
            train_ids = store(train_ids.select("doc_id"))
            texts = possibly_among(texts, train_ids)
        train_texts = (
            texts.drop("doc_id")
            .join(_assign_folds(texts, train_ids), DOCUMENT_KEY)
            .distinct()
        )
        return train_kneser_ney(train_texts.withColumnRenamed("lang", "model"), order)


def assess_quality(
    documents: DataFrame, models: NgramModels, band_ratio: float = BAND_RATIO
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``doc_id``, ``text``, ``lang``.

    * ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and ``SYMBOLS``.
    * ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
      counts words covered by a ``REPEAT_WINDOW``-word window that repeats within the text.
    * ``base_failed`` flags texts that are too short or too repetitive, including null or empty
      texts.
    * ``perplexity`` is computed for ``model_lang``, which is the row's language. If that is null or
      has no model, the language with the lowest perplexity is used, breaking ties alphabetically.
    * ``min_perplexity`` and ``max_perplexity`` are inclusive bounds, a factor of ``band_ratio``
      below and above the median of that language's texts that pass the base rules.

    If there are no models, the last four columns are null and only the base rules apply. Duplicate
    rows are preserved and each counts toward the median. Other columns are dropped.
    """
    keys = ("doc_id", *DOCUMENT_KEY)

    def compute_counts(block: pa.RecordBatch) -> dict:
        return {name: block[name] for name in keys} | _counts(block["text"])

    rows = _with_document_key(documents)
    counts = map_blocks(
        rows, compute_counts, ", ".join(f"{name} long" for name in (*keys, *COUNTS))
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics = counts.join(_score_fluency(rows, models), DOCUMENT_KEY, "left").drop(
        *DOCUMENT_KEY
    )
    metrics = materialize_table(
        metrics.withColumn("base_failed", expr(failed_expr)), "measures"
    )
    # Rounded logs have low cardinality, so the median uses a small histogram that merges exactly.
    median = F.pow(10.0, F.median(F.round(log10("perplexity"), 2)))
    bands = (
        metrics.where("NOT base_failed")
        .groupBy("model_lang")
        .agg(
            (median / band_ratio).alias("min_perplexity"),
            (median * band_ratio).alias("max_perplexity"),
        )
    )
    # Safe to broadcast: there is at most one row per language.
    return metrics.join(broadcast(bands), "model_lang", "left").selectExpr(
        *("doc_id", *COUNTS, "base_failed"),
        "NOT base_failed AND (perplexity BETWEEN min_perplexity AND max_perplexity) IS NOT FALSE"
        " AS kept",
        *("model_lang", "perplexity", "min_perplexity", "max_perplexity"),
    )


def _with_document_key(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``lang``, ``text`` and a ``DOCUMENT_KEY`` versioned by text and lang."""
    lang = col("lang").cast("string")
    version = xxhash64(sanitized_text(), lang).alias("version")
    return documents.select(
        "doc_id", document_join_key(), version, lang, sanitized_text()
    )


def _assign_folds(texts: DataFrame, train_ids: DataFrame | None) -> DataFrame:
    """Return one ``DOCUMENT_KEY`` per distinct training text, with its fold in ``half``.

    Texts connected by shared sketches go to the same fold, determined by their component's root.
    The join with ``train_ids`` runs after sketching to avoid shuffling the texts.
    """
    key_cols = ("doc_id", *DOCUMENT_KEY, "node")

    def compute_sketches(block: pa.RecordBatch) -> dict:
        sketches = Shingles.of(block["text"], _ALIKE.shingle_words).sketches(_ALIKE)
        return {"sketches": list(sketches)} | {name: block[name] for name in key_cols}

    keyed = texts.withColumn("node", expr("xxhash64(text) & -2 | crc32(text) % 2"))
    schema = (
        f"{keyed.select(*key_cols).schema.toNullable().toDDL()}, sketches array<long>"
    )
    sketched = map_blocks(keyed, compute_sketches, schema)
    with scratch_tables(texts.sparkSession, "sketches") as store:
        nodes = store(
            sketched
            if train_ids is None
            else sketched.join(train_ids, "doc_id", "semi")
        )
        members = nodes.select("node", explode("sketches").alias("sketch"))
        buckets = members.groupBy("sketch").agg(
            F.min("node").alias("low"), F.max("node").alias("top")
        )
        edges = members.join(store(buckets.where("low < top").drop("top")), "sketch")
        roots = find_component_roots(
            edges.where("node > low").select("node", "low").distinct(), store
        )
        distinct_nodes = nodes.groupBy("version", "node").agg(F.min("id").alias("id"))
        labeled = with_root(distinct_nodes, roots, "node", "root")
        return materialize_table(
            labeled.selectExpr(*DOCUMENT_KEY, "pmod(root, 2) AS half"), "halves"
        )


def _counts(texts: pa.Array) -> dict:
    words = TokenizedTexts.of(texts)
    is_char_start = words.data & 0xC0 != 0x80
    starts, counts = words.windows(REPEAT_WINDOW)
    hashes = window_hashes(words.hashes(), range(REPEAT_WINDOW))[starts]
    hashes += np.repeat(mix64(np.arange(len(texts))), counts)
    order = np.argsort(hashes)
    is_duplicate = ~run_starts(hashes[order])
    repeat_starts = starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    in_repeat = span_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return {
        "n_words": words.counts,
        "word_chars": row_sums(words.in_word & is_char_start, words.byte_bounds),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": row_sums(in_repeat, words.bounds),
    }


def _score_fluency(rows: DataFrame, models: NgramModels) -> DataFrame:
    """Return ``model_lang`` and ``perplexity`` per ``DOCUMENT_KEY``; empty if no models exist."""
    if not models:
        null_exprs = "string(NULL) AS model_lang", "double(NULL) AS perplexity"
        return rows.limit(0).selectExpr(*DOCUMENT_KEY, *null_exprs)
    languages = list(models)
    candidates = when(col("lang").isin(languages), array("lang")).otherwise(
        lit(languages)
    )
    scored = score_texts(rows.withColumn("model", explode(candidates)), models)
    best = scored.groupBy(DOCUMENT_KEY).agg(
        F.min(struct("perplexity", "model")).alias("best")
    )
    return best.selectExpr(*DOCUMENT_KEY, "best.model AS model_lang", "best.perplexity")
