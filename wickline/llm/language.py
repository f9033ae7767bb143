"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte
is encoded in the longest context in which it was observed, after an escape from each longer one.
Escapes follow method C with exclusion (Moffat, 1990). The trees are frozen after training, and a
text is assigned to the language that encodes it in the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wickline.llm.arrays import find, flatten_bytes, parent_indices, row_sums
from wickline.llm.blocks import (
    annotate_blocks,
    map_blocks,
    temp_column_name,
    sanitized_text,
)
from wickline.llm.tables import sample_training_texts

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 8 << 20
MIN_SCORE = 0.9
MAX_BITS_PER_BYTE = 8.0
_BLOCK_BYTES = 3 << 20


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte and its ``order`` preceding bytes as one integer, and the text offsets.

    Texts are left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.append(np.zeros(8, np.uint8), data)
    ngrams = np.ndarray(
        len(data), ">i8", padded, offset=1, strides=(1,)
    ) & _low_bytes_mask(order + 1)
    for pos in range(order):
        pad_idx = offsets[:-1][np.diff(offsets) > pos] + pos
        ngrams[pad_idx] |= _low_bytes_mask(order + 1) ^ _low_bytes_mask(pos + 1)
    return ngrams, offsets


class _TreeLevel(NamedTuple):
    """The tree's contexts of one length and the bytes observed after them, both sorted."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Total count of a context's bytes in its parent context, where they are excluded on escape.
    counts_in_parent: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._depths: list[_TreeLevel] = []
        for length in range(order + 1):
            suffixes, inverse = np.unique(
                ngrams & _low_bytes_mask(length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            contexts, context_idx = np.unique(suffixes >> 8, return_inverse=True)
            parent_counts = np.zeros(len(suffixes))
            if length:
                parent = self._depths[-1]
                parent_counts = parent.counts[
                    find(parent.grams, suffixes & _low_bytes_mask(length))[0]
                ]
            sums = (
                np.bincount(context_idx, weights)
                for weights in (suffix_counts, None, parent_counts)
            )
            self._depths.append(_TreeLevel(suffixes, suffix_counts, contexts, *sums))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        excluded_count = excluded_bytes = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._depths))):
            suffixes = ngrams[pending_idx] & _low_bytes_mask(length + 1)
            context_idx, context_found = find(level.contexts, suffixes >> 8)
            ngram_idx, ngram_found = find(level.grams, suffixes)
            escape_count = np.where(
                context_found, level.distinct[context_idx] - excluded_bytes, 0
            )
            total = level.totals[context_idx] - excluded_count + escape_count
            symbol_count = np.where(ngram_found, level.counts[ngram_idx], escape_count)
            # Escaping costs no bits if the context is unseen or all of its bytes are excluded.
            has_symbols = escape_count > 0
            bits[pending_idx[has_symbols]] += np.log2(
                total[has_symbols] / symbol_count[has_symbols]
            )
            excluded_count = (context_found * level.counts_in_parent[context_idx])[
                ~ngram_found
            ]
            excluded_bytes = (context_found * level.distinct[context_idx])[~ngram_found]
            pending_idx = pending_idx[~ngram_found]
        bits[pending_idx] += np.log2(256 - excluded_bytes)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each text (rows) in each language (columns)."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        # Score each distinct n-gram once, in sorted order to speed up the tree lookups.
        distinct, rank = np.unique(encoded.dictionary, return_inverse=True)
        inverse = rank[encoded.indices.to_numpy()]
        return np.column_stack(
            [
                row_sums(tree.code_lengths(distinct)[inverse], offsets)
                for tree in self.trees.values()
            ]
        )


def train_language_model(
    labelled_texts: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train on ``text`` and ``lang`` with contexts of up to ``order`` bytes, skipping null labels.

    The model is fitted on a sample of ``sample_bytes`` from ``sample_training_texts``. This also
    bounds the data collected and broadcast: each tree level has at most one entry per sampled byte.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")

    def count_ngrams(block: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, offsets = extract_byte_ngrams(block["text"], order)
        labels = (
            block["lang"].dictionary_encode().take(parent_indices(np.diff(offsets)))
        )
        grouped = pa.table({"lang": labels, "gram": ngrams}).group_by(
            ["lang", "gram"], False
        )
        return grouped.aggregate([([], "count_all")]).combine_chunks().to_batches()[0]

    sample = sample_training_texts(labelled_texts, sample_bytes)
    partials = map_blocks(
        sample, count_ngrams, "lang string, gram long, count_all long"
    )
    counts = (
        partials.groupBy("lang", "gram")
        .agg(F.sum("count_all").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each row's full text.

    The score is the predicted language's posterior probability under a uniform prior; ties are
    broken alphabetically. Text that is null or has no letters is labelled ``und``, with score 0 and
    null ``bits_per_byte``, as is all text if the model has no languages. Rows are classified
    independently: duplicates are preserved, and other columns pass through unless an output column
    has the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def classify_block(block: pa.RecordBatch) -> dict:
        texts = block["text"]
        languages = list(broadcast_model.value.trees)
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            False
        ) & bool(languages)
        bits = (
            broadcast_model.value.code_lengths(texts)
            if languages
            else np.zeros((len(texts), 1))
        )
        min_bits = bits.min(axis=1)
        predicted_idx = np.where(is_classifiable, bits.argmin(axis=1), len(languages))
        n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_idx),
            "score": is_classifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(min_bits / n_bytes, mask=~is_classifiable),
        }

    schema = "lang_pred string, score double, bits_per_byte double"
    return annotate_blocks(
        documents, classify_block, schema, sanitized_text(), size=_BLOCK_BYTES
    )


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep confidently identified documents and their columns, setting ``lang`` to the prediction.

    A text is rejected if it is ``und``, if its score is below ``min_score``, or if even the best
    language needs more than ``max_bits_per_byte``, e.g. for a script not seen in training.
    """
    struct_col = temp_column_name()
    predictions = identify_languages(
        documents.select(struct("*").alias(struct_col), "text"), model
    )
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    identified = predictions.where(is_confident).select(
        col(struct_col).withField("lang", col("lang_pred")).alias(struct_col)
    )
    return identified.select(f"{struct_col}.*")
