"""Tokenize a block of texts and hash the words without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wickline.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, where word ``k`` is ``data[starts[k]:ends[k]]``.

    Text ``i`` starts at byte offset ``byte_bounds[i]`` and word index ``bounds[i]``.
    """

    data: np.ndarray
    in_word: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
        """Split each text into maximal runs of non-separator bytes."""
        data, byte_bounds = flatten_bytes(texts)
        lookup_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(lookup_table), bool)
        word_before = np.append(False, in_word)
        word_after = np.append(in_word, False)
        is_boundary = ~(word_before & word_after)
        is_boundary[byte_bounds] = True
        starts = np.flatnonzero(word_after & is_boundary)
        ends = np.flatnonzero(word_before & is_boundary)
        return cls(
            data,
            in_word,
            byte_bounds,
            starts,
            ends,
            np.searchsorted(starts, byte_bounds),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
            return mix64(uint64_view[offsets] << excess_bits)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes, word_indices, mix64(chunk_hashes + chunk_offsets.astype(np.uint64))
        )
        return mix64(hashes)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words. Ids are collision-free but only valid within this block."""
        words = binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each window that fits in a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def window_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Return an order-sensitive hash of the values at the given offsets from each position."""
    combined = np.zeros_like(hashes)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return mix64(combined)


def append_eos_tokens(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a zero EOS token to each text's word hashes and return the tokens and text offsets."""
    bounds = sizes_to_offsets(counts + 1)
    tokens = np.zeros(bounds[-1], np.uint64)
    tokens[concat_ranges(bounds[:-1], counts)] = hashes
    return tokens, bounds
