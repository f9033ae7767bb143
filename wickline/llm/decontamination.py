"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed hashes only the words at a mask's 1 positions, so a substitution at a 0 position does
not change the hash. A seed shared by a document and a benchmark item gives a candidate alignment,
which is then verified by comparing the aligned words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from wickline.functions import with_expressions, filter_without_pushdown
from wickline.llm.arrays import sizes_to_offsets, list_array, parent_indices
from wickline.llm.blocks import map_blocks, temp_column_name, sanitized_text
from wickline.llm.tables import (
    DOCUMENT_KEY,
    attach,
    keyed_texts,
    materialize_table,
    scratch_tables,
)
from wickline.llm.words import TokenizedTexts, window_hashes

_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_PUNCTUATION = r"[^\pL\pM\pN\x00-\x7f]"
_SEEDED = "words array<long>, seeds array<struct<seed long, place long>>"
# The Bloom filter uses at least four 64-bit cells per benchmark seed, clamped to 512 KB - 32 MB.
_FEWEST_CELLS, _MOST_CELLS = 1 << 16, 1 << 22
# A seed's high bits select the cell, and each 6-bit group of its low bits selects a bit in it.
_CELL_SHIFT = 36
_BIT_SHIFTS = range(0, _CELL_SHIFT, 6)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as at least ``min_matches`` matching words within ``window`` words.

    Items shorter than ``min_matches`` must match in full, and items shorter than ``min_item_words``
    are ignored as too short to indicate contamination. The default masks have no false negatives:
    for any three substitutions in 16 words, at least one mask still matches.
    """

    window: int = 16
    min_matches: int = 13
    min_item_words: int = 7
    masks: Sequence[str] = ("1110111", "111000010011")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``overlaps``, the spans of each document that match ``benchmark`` (item_id, text).

    Words are case-insensitive runs of letters and digits. Each overlap has the ``item_id``, the
    ``start`` and ``end`` word offsets in the document, and the number of ``matches`` in that span.
    The list is empty for uncontaminated, null or empty text, or if the benchmark is empty.
    Duplicate items count once. Duplicate documents are preserved and other columns pass through;
    an existing ``overlaps`` column is overwritten.
    """
    annotated = attach(
        documents, _compute_overlaps(documents, benchmark, rule), "overlaps"
    )
    return annotated.withColumn("overlaps", coalesce("overlaps", array()))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap the benchmark, leaving the remaining rows unchanged."""
    flag_col = temp_column_name()
    contaminated = _compute_overlaps(documents, benchmark, rule).withColumn(
        flag_col, lit(True)
    )
    return (
        attach(documents, contaminated, flag_col)
        .where(col(flag_col).isNull())
        .drop(flag_col)
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    spark = documents.sparkSession

    def extract_item_seeds(block: pa.RecordBatch) -> dict:
        return _filter_by_seeds(block, rule.masks)

    def extract_candidate_seeds(block: pa.RecordBatch) -> dict:
        return _filter_by_seeds(block, rule.masks, bloom_filter.value)

    with scratch_tables(spark, "seeds") as store:
        items = benchmark.select(
            col("item_id").cast("long"), sanitized_text()
        ).distinct()
        items = map_blocks(items, extract_item_seeds, f"item_id long, {_SEEDED}")
        items = items.where(size("words") >= rule.min_item_words)
        items = store(items.withColumn("item", monotonically_increasing_id()))
        item_seeds = items.select("item", inline("seeds")).toDF(
            "item", "seed", "item_place"
        )
        bloom_filter = spark.sparkContext.broadcast(_seed_filter(item_seeds))
        schema = f"id long, version long, {_SEEDED}"
        candidates = map_blocks(keyed_texts(documents), extract_candidate_seeds, schema)
        candidates = store(candidates.dropDuplicates(DOCUMENT_KEY))
        seed_hits = candidates.select(*DOCUMENT_KEY, inline("seeds")).join(
            item_seeds, "seed"
        )
        aligned = (
            seed_hits.selectExpr(
                *DOCUMENT_KEY, "item", "int(place - item_place) AS shift"
            )
            .distinct()
            .join(items.selectExpr("item", "item_id", "words AS item_words"), "item")
            .join(candidates.drop("seeds"), DOCUMENT_KEY)
        )
        overlap = struct("item_id", "start", "end", "matches")
        overlaps_by_doc = _verify_overlaps(aligned, rule).groupBy(DOCUMENT_KEY)
        return materialize_table(
            overlaps_by_doc.agg(array_sort(collect_set(overlap)).alias("overlaps")),
            "overlaps",
        )


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of bounded size so only corpus seeds that may match are shuffled.

    Each seed sets six bits in one cell. If the benchmark is too large for the filter, more false
    positives reach the join, which is slower but does not affect the result.
    """
    num_cells = min(max(4 << seeds.count().bit_length(), _FEWEST_CELLS), _MOST_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    by_cell = seeds.groupBy(expr(f"(seed >> {_CELL_SHIFT}) & {num_cells - 1}"))
    nonzero_cells = by_cell.agg(expr(f"bit_or({bitmask_sql})")).toArrow()
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells


def _filter_by_seeds(
    block: pa.RecordBatch, masks: Sequence[str], bloom_filter: np.ndarray | None = None
) -> dict:
    """Return rows with seeds that pass the optional filter, with those seeds and all word hashes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(block["text"]), _OTHER_PUNCTUATION, " "
    )
    words = TokenizedTexts.of(normalized, _NOT_ALPHANUMERIC)
    hashes = words.hashes()
    seeds_per_mask = []
    for mask_index, mask in enumerate(masks):
        starts, _ = words.windows(len(mask))
        match_offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
        seeds = window_hashes(hashes, match_offsets).view(np.int64)[starts] ^ mask_index
        for shift in () if bloom_filter is None else _BIT_SHIFTS:
            cell = bloom_filter[(seeds >> _CELL_SHIFT) & (len(bloom_filter) - 1)]
            bit_is_set = (cell >> (seeds >> shift & 63)) & 1 == 1
            starts = starts[bit_is_set]
            seeds = seeds[bit_is_set]
        seeds_per_mask.append((starts, seeds))
    starts, seeds = np.concatenate(seeds_per_mask, axis=1)
    order = np.argsort(starts)
    rows, counts = np.unique(
        np.searchsorted(words.bounds, starts, "right") - 1, return_counts=True
    )
    word_offsets = starts[order] - words.bounds[rows][parent_indices(counts)]
    seed_structs = pa.StructArray.from_arrays(
        [seeds[order], word_offsets], ["seed", "place"]
    )
    return {
        **{
            name: block[name].take(rows)
            for name in block.schema.names
            if name != "text"
        },
        "words": list_array(hashes.view(np.int64), words.bounds).take(rows),
        "seeds": list_array(seed_structs, sizes_to_offsets(counts)),
    }


def _verify_overlaps(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare ``item_words`` with ``words`` at offset ``shift``; keep rows that satisfy the rule."""
    last_match_offset = f"least({rule.min_matches}, size(item_words)) - 1"
    positions = "sequence(0, size(item_words) - 1)"
    match_spans = with_expressions(
        with_expressions(
            aligned,
            equal=f"filter({positions}, i -> get(words, shift + i) = item_words[i])",
        ),
        low=f"array_min(filter(equal, (i, k) -> get(equal, k + {last_match_offset}) - i < {rule.window}))",
        high=f"array_max(filter(equal, (i, k) -> i - get(equal, k - ({last_match_offset})) < {rule.window}))",
    )
    return with_expressions(
        filter_without_pushdown(match_spans, "low IS NOT NULL"),
        start="shift + low",
        end="shift + high + 1",
        matches="size(filter(equal, i -> i >= low AND i <= high))",
    )
