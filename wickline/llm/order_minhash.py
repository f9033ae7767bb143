"""Order MinHash sketches (Marçais et al., 2019) and sequence alignment to verify their matches.

Each text is represented as a sequence of word shingles. Two texts are aligned by inserting and
deleting shingles, and their similarity is the fraction of alignment columns that match: one minus
the edits per column. It equals the weighted Jaccard index if the shared shingles appear in the
same order, and is lower otherwise.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
)
from wickline.llm.words import TokenizedTexts, window_hashes

_PLACE_BITS = np.uint64(0xFFFFFFFF)
_STRIP_ROWS = 1024
_FIRST_SLACK = 256
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings: threshold, shingle and sketch sizes, and false negative rate."""

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_shingles: int = 4
    miss_chance: float = 1e-4

    @property
    def sketches(self) -> int:
        """Number of sketches needed to meet ``miss_chance`` for long texts at the threshold."""
        mismatch_prob = 1 - self.threshold**self.sketch_shingles
        return (
            math.ceil(math.log(self.miss_chance, mismatch_prob)) if mismatch_prob else 1
        )

    @property
    def share_of_both(self) -> float:
        """Minimum number of matches for two texts, as a fraction of their combined length."""
        return self.threshold / (1 + self.threshold) * (1 - 1e-12)


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts, both plain and labeled with their occurrence number."""

    plain: np.ndarray
    labelled: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of lowercased words, padding short texts to one full shingle."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        counts = np.maximum(words.counts - width + 1, 1)
        offsets = sizes_to_offsets(counts + width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        hashes = window_hashes(padded, range(width))[
            concat_ranges(offsets[:-1], counts)
        ]
        salted = hashes + np.repeat(mix64(offsets[:-1]), counts)
        return cls(
            hashes,
            mix64(hashes + _occurrence_numbers(salted)),
            sizes_to_offsets(counts),
        )

    def sketches(self, similarity: Similarity) -> np.ndarray:
        """Return a sketch matrix with one row per text and one column per hash function.

        Each sketch is a hash of the text's lowest-ranked shingles, taken in text order.
        """
        positions = np.arange(len(self.labelled), dtype=np.uint64)
        columns = []
        for multiplier in mix64(np.arange(similarity.sketches)) | np.uint64(1):
            # Store the position in each rank's low bits, so the minimum also gives the argmin.
            ranks = self.labelled * multiplier
            ranks &= ~_PLACE_BITS
            ranks |= positions
            min_positions = []
            for _ in range(similarity.sketch_shingles):
                min_positions.append(
                    np.minimum.reduceat(ranks, self.bounds[:-1]) & _PLACE_BITS
                )
                ranks[min_positions[-1]] |= ~_PLACE_BITS
            sketch = multiplier
            for position in np.sort(min_positions, axis=0):
                sketch = mix64(sketch + self.labelled[position])
            columns.append(sketch)
        return np.column_stack(columns).view(np.int64)


def _occurrence_numbers(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys)
    is_duplicate = ~run_starts(keys[order])
    dup_indices = order[is_duplicate | np.roll(is_duplicate, -1)]
    dup_indices = dup_indices[np.lexsort([dup_indices, keys[dup_indices]])]
    ranks = np.arange(len(dup_indices))
    occurrences = np.zeros(len(keys), np.uint64)
    occurrences[dup_indices] = ranks - np.maximum.accumulate(
        ranks * run_starts(keys[dup_indices])
    )
    return occurrences


def count_shared_shingles(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the occurrence-labeled shingles shared by each pair of texts in a small batch.

    Each count is an upper bound on the number of matches in any alignment of that pair.
    """
    order = np.argsort(hashes)
    text_ids = parent_indices(counts)[order]
    starts = np.flatnonzero(run_starts(hashes[order]))
    # Merge shingles found in the same set of texts into one weighted incidence matrix column.
    text_set_hashes = np.add.reduceat(mix64(text_ids), starts)
    _, unique_indices, weights = np.unique(
        text_set_hashes, return_index=True, return_counts=True
    )
    sizes = np.diff(starts, append=len(order))
    shared_counts = np.zeros((len(counts), len(counts)))
    for offset in range(0, len(unique_indices), _MATRIX_COLUMNS):
        chunk = slice(offset, offset + _MATRIX_COLUMNS)
        col_starts = starts[unique_indices[chunk]]
        col_sizes = sizes[unique_indices[chunk]]
        incidence = np.zeros((len(counts), len(col_sizes)))
        incidence[
            text_ids[concat_ranges(col_starts, col_sizes)], parent_indices(col_sizes)
        ] = 1
        shared_counts += incidence * weights[chunk] @ incidence.T
    return shared_counts


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length`` items.

    Such an alignment has few gaps, so it stays within a band around the diagonal. The band starts
    narrow and widens until the search succeeds or it covers the maximum number of gaps.
    """
    max_slack = min(len(left), len(right)) - min_length
    slack = _FIRST_SLACK
    while slack < max_slack:
        if _banded_lcs_length(left, right, slack) >= min_length:
            return True
        slack *= 4
    return max_slack >= 0 and _banded_lcs_length(left, right, max_slack) >= min_length


def _banded_lcs_length(left: np.ndarray, right: np.ndarray, slack: int) -> int:
    """Compute the banded longest common subsequence length with bit-parallel rows (Hyyrö, 2004).

    ``deltas`` marks the columns where the current row of the DP table increases. The column window
    slides forward for each strip of rows, and deltas that fall behind it are final.
    """
    lower_band = slack + max(len(left) - len(right), 0)
    upper_band = slack + max(len(right) - len(left), 0)
    deltas = prefix_length = col_start = 0
    for row_start in range(0, len(left), _STRIP_ROWS):
        shift = max(row_start - lower_band, 0) - col_start
        prefix_length += (deltas & ((1 << shift) - 1)).bit_count()
        deltas = deltas >> shift
        col_start = col_start + shift
        rows = left[row_start : row_start + _STRIP_ROWS]
        columns = right[col_start : row_start + _STRIP_ROWS + upper_band]
        match_masks: dict[int, int] = defaultdict(int)
        match_indices = np.flatnonzero(np.isin(columns, rows))
        for column, item in zip(
            match_indices.tolist(), columns[match_indices].tolist()
        ):
            match_masks[item] |= 1 << column
        window_mask = (1 << len(columns)) - 1
        zero_deltas = window_mask ^ deltas
        for item in rows.tolist():
            if matched := zero_deltas & match_masks[item]:
                zero_deltas = (
                    (zero_deltas + matched) | (zero_deltas - matched)
                ) & window_mask
        deltas = window_mask ^ zero_deltas
    return prefix_length + deltas.bit_count()
