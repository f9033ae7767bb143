"""Byte-level BPE tokenization that applies merges in batches.

Typical encoders repeatedly scan each word for its lowest-rank pair. Here each task stores the
distinct words of its input as a single linked list of bytes, with an inverted index from each
token pair to its positions. It then applies the vocabulary's merges in one pass, in rank order.
Each merge visits only its own positions and indexes only the new pairs formed with adjacent
tokens. Words are tokenized independently, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.llm import arrays
from wickline.llm.blocks import annotate_blocks, sanitized_text

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for these rank files. It splits text into words; no token spans two words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MERGE_BATCH_BYTES = 8 << 20
_SPLIT = regex.compile(SPLIT_PATTERN)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"
_NO_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and the merge pair of each multi-byte token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._size = max(ranks.values()) + 1
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        unknown = "\N{REPLACEMENT CHARACTER}".encode()
        self._spellings = pa.array(
            [token_by_rank.get(rank, unknown) for rank in range(self._size + 1)]
        )
        self._merges = sorted(
            (rank, *_find_merge_pair(token, ranks))
            for token, rank in ranks.items()
            if len(token) > 1
        )
        pair_ranks = sorted(
            (left * self._size + right, rank) for rank, left, right in self._merges
        )
        # The leading sentinel matches no pair. It keeps the table non-empty if there are no merges.
        self._pairs, self._merged = np.array(
            [(_NO_TOKEN, _NO_TOKEN), *pair_ranks]
        ).T.copy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = arrays.flatten_bytes(texts)
        split_points = np.flatnonzero(_find_safe_split_points(data, offsets))
        pieces = arrays.binary_array(data, split_points).dictionary_encode()
        piece_words = _split_pieces(pieces.dictionary)
        words = piece_words.values.dictionary_encode()
        word_tokens = arrays.list_array(
            *self._replay(*arrays.flatten_bytes(words.dictionary))
        )
        piece_tokens = _concat_lists(
            word_tokens.take(words.indices), piece_words.offsets.to_numpy()
        )
        return _concat_lists(
            piece_tokens.take(pieces.indices), np.searchsorted(split_points, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Unknown or null ids decode to U+FFFD."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size
        )
        data, token_offsets = arrays.flatten_bytes(self._spellings.take(flat_ids))
        row_offsets = arrays.sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return arrays.binary_array(data, token_offsets[row_offsets])

    def _replay(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to a ragged array of word bytes, returning token ids and offsets."""
        tokens = self._byte_ranks[data]
        next_pos = np.arange(1, len(data) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = _NO_TOKEN
        # Positions of each mergeable pair, keyed by the rank of the merged token.
        positions_by_rank: dict[int, np.ndarray] = {}

        def index_pairs_at(positions: np.ndarray) -> None:
            pairs = (
                tokens[positions].astype(np.int64) * self._size
                + tokens[next_pos[positions]]
            )
            merge_indices, mergeable = arrays.find(self._pairs, pairs)
            entries = np.sort(
                (self._merged[merge_indices] << 32 | positions)[mergeable]
            )
            entries = entries[arrays.run_starts(entries)]
            ranks = entries >> 32
            positions = entries & 0xFFFFFFFF
            starts = arrays.run_starts(ranks).nonzero()[0].tolist()
            # A pair appears only when the later of its tokens is created, so it is indexed once.
            for rank, start, stop in zip(
                ranks[starts].tolist(), starts, [*starts[1:], None]
            ):
                positions_by_rank[rank] = positions[start:stop]

        index_pairs_at(np.flatnonzero(next_pos != _NO_TOKEN))
        for rank, left, right in self._merges:
            if rank not in positions_by_rank:
                continue
            positions = positions_by_rank.pop(rank)
            positions = positions[
                (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _select_non_overlapping_pairs(positions, next_pos)
            removed = next_pos[positions]
            tokens[positions], tokens[removed] = rank, _NO_TOKEN
            next_pos[positions] = next_pos[removed]
            with_successor = positions[next_pos[positions] != _NO_TOKEN]
            prev_pos[next_pos[with_successor]] = with_successor
            predecessors = prev_pos[positions]
            index_pairs_at(
                np.concatenate(
                    [predecessors[predecessors != _NO_TOKEN], with_successor]
                )
            )
        remaining = np.flatnonzero(tokens != _NO_TOKEN)
        return tokens[remaining], np.searchsorted(remaining, offsets)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking text boundaries and spaces not followed by whitespace.

    The regex always starts a word at these points, so it only needs to run on the distinct pieces
    between them.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split_point[spaces] = ~np.isin(
        data[spaces + 1], list(_WHITESPACE_LEAD_BYTES), kind="table"
    )
    is_split_point[offsets] = True
    return is_split_point


def _split_pieces(pieces: pa.Array) -> pa.ListArray:
    """Split each piece into words.

    A piece that is guaranteed to start a word shares a regex scan with the previous piece.
    """
    data, offsets = arrays.flatten_bytes(pieces)
    continues_run = _find_safe_split_points(data, offsets[:0])[offsets[:-1]] & (
        np.diff(offsets) > 1
    )
    continues_run[:1] = False
    runs = arrays.binary_array(
        data, offsets[np.append(~continues_run, True)]
    ).to_pylist()
    words = pa.array(
        [word for run in runs for word in _SPLIT.findall(run.decode())], pa.string()
    )
    return arrays.list_array(
        words, np.searchsorted(arrays.flatten_bytes(words)[1], offsets)
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return arrays.list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by selecting greedily from left to right."""
    indices = np.arange(len(positions))
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = next_pos[positions[:-1]] != positions[1:]
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Recover the ranks of the two tokens that merge into ``token``, which rank files omit."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank)
            for left, right in itertools.pairwise(parts)
        ]
        index = pair_ranks.index(min(pair_ranks))
        if pair_ranks[index] >= token_rank:
            raise ValueError(f"token {token_rank} is not a merge of two earlier tokens")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.tiktoken`` rank file, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    return _parse_ranks(file.read_bytes())


@lru_cache(maxsize=2)
def _parse_ranks(content: bytes) -> Vocabulary:
    lines = (line.split() for line in content.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, batch_bytes: int = MERGE_BATCH_BYTES
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's output without special tokens.

    Each merge pass covers the distinct words in ``batch_bytes`` of text. This bounds task memory
    and does not affect the result. Null or empty text produces no tokens. Duplicate rows are
    preserved and other columns pass through; an existing ``token_ids`` column is overwritten.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return annotate_blocks(
        documents,
        lambda block: {"token_ids": broadcast_vocab.value.encode(block["text"])},
        "token_ids array<int>",
        sanitized_text(),
        size=batch_bytes,
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. A null list decodes to empty bytes.

    The result is binary because a truncated list of ids may end partway through a character.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return annotate_blocks(
        encoded,
        lambda block: {"decoded": broadcast_vocab.value.decode(block["token_ids"])},
        "decoded binary",
        col("token_ids"),
    )


def round_trip_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(block: pa.RecordBatch) -> dict:
        ids = broadcast_vocab.value.encode(block["text"])
        return {"token_ids": ids, "decoded": broadcast_vocab.value.decode(ids)}

    schema = "token_ids array<int>, decoded binary"
    return annotate_blocks(
        documents, round_trip, schema, sanitized_text(), size=MERGE_BATCH_BYTES
    )
