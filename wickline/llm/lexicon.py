"""Assign integer ids to the words of a corpus, with no limit on vocabulary size.

The corpus is split into blocks, each stored as one row with its own list of distinct words. The
lexicon is sharded by word hash. Each block looks up a word only once, which limits skew: even a
frequent word costs its shard at most one request per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from wickline.llm.arrays import list_array
from wickline.llm.blocks import map_blocks, map_groups, sanitized_text
from wickline.llm.packing import (
    scatter_records,
    look_up,
    pack,
    gather_replies,
    build_replies,
    unpack,
)
from wickline.llm.tables import materialize_table
from wickline.llm.words import TokenizedTexts, append_eos_tokens

BLOCK_BYTES = 4 << 20
NO_WORD, UNKNOWN_WORD = 0, 1
# Exclusive upper bound on the counts tracked in the count-of-counts histogram.
COUNT_HISTOGRAM_SIZE = 8


def build_token_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize documents into blocks with unique ids. Materialize the result before using it.

    A document's tokens are its ASCII-lowercased words followed by one EOS token. Blocks are
    dictionary-encoded: ``words`` holds the distinct hashes, ``counts`` their frequencies, and
    ``tokens`` the indices into ``words``.
    """

    def tokenize(block: pa.RecordBatch) -> dict:
        words = TokenizedTexts.of(pc.ascii_lower(block["text"]))
        tokens, offsets = append_eos_tokens(
            words.hashes() >> np.uint64(1), words.counts
        )
        encoded = pa.array(tokens).dictionary_encode()
        indices = encoded.indices.to_numpy()
        return {
            "doc_ids": list_array(block["doc_id"], np.array([0, len(block)])),
            "size": [len(tokens)],
            "lengths": pack(np.diff(offsets)),
            "tokens": pack(indices),
            "words": pack(encoded.dictionary.to_numpy()),
            "counts": pack(np.bincount(indices)),
        }

    packed_fields = "lengths binary, tokens binary, words binary, counts binary"
    texts = documents.select(col("doc_id").cast("long"), sanitized_text())
    schema = f"doc_ids array<long>, size long, {packed_fields}"
    blocks = map_blocks(texts, tokenize, schema, size=block_bytes)
    return blocks.withColumn("sender", monotonically_increasing_id())


def spectrum(counts: np.ndarray) -> list[np.ndarray]:
    """Return the histogram of counts below ``COUNT_HISTOGRAM_SIZE`` as a single-row column."""
    return [
        np.bincount(
            counts[counts < COUNT_HISTOGRAM_SIZE], minlength=COUNT_HISTOGRAM_SIZE
        )
    ]


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary with one row per shard: ``words`` (most frequent first), ``counts``, totals."""

    table: DataFrame
    shards: int

    @classmethod
    def of(cls, blocks: DataFrame, n_shards: int) -> Lexicon:
        """Build a lexicon from the materialized output of ``build_token_blocks``."""

        def merge_counts(partial_counts: pa.Table) -> dict:
            words, counts = unpack(partial_counts, "words", "counts")
            words, word_indices = np.unique(words, return_inverse=True)
            counts = np.bincount(word_indices, counts).astype(np.int64)
            order = np.argsort(-counts, kind="stable")
            return {
                "shard": [partial_counts["shard"][0].as_py()],
                "words": pack(words[order]),
                "counts": pack(counts[order]),
                "n_words": [len(words)],
                "spectrum": spectrum(counts),
            }

        schema = (
            "shard int, words binary, counts binary, n_words long, spectrum array<long>"
        )
        rows = map_groups(
            [_partition_words(blocks, n_shards, "words", "counts")],
            "shard",
            merge_counts,
            schema,
        )
        return cls(materialize_table(rows, "lexicon", n_shards), n_shards)

    def number(self, blocks: DataFrame) -> DataFrame:
        """Replace each block's word hashes with their ``ids`` and ``counts`` in this lexicon.

        Frequent words get small ids, which compress well. Out-of-vocabulary words map to
        ``UNKNOWN_WORD``.
        """
        n_shards = self.shards

        def look_up_ids(requests: pa.Table, lexicon_shard: pa.Table) -> dict:
            words, counts = unpack(lexicon_shard, "words", "counts")
            ids = np.arange(len(words)) * n_shards + words % n_shards + 1
            ids, counts = look_up(*unpack(requests, "words"), words, ids, counts)
            return build_replies(
                requests, "words", {"ids": ids + UNKNOWN_WORD, "counts": counts}
            )

        def attach_ids(block: pa.Table, replies: pa.Table) -> dict:
            ids, counts = gather_replies(
                replies, unpack(block, "words")[0] % n_shards, "ids", "counts"
            )
            columns = {
                name: block[name].combine_chunks() for name in block.schema.names
            }
            return columns | {"ids": pack(ids), "counts": pack(counts)}

        reply_fields = "sender long, ids binary, counts binary"
        inputs = [
            _partition_words(blocks, n_shards, "words"),
            self.table.select("shard", "words", "counts"),
        ]
        replies = map_groups(inputs, "shard", look_up_ids, f"shard int, {reply_fields}")
        schema = f"{reply_fields}, doc_ids array<long>, lengths binary, tokens binary"
        return map_groups(
            [blocks.drop("counts"), replies], "sender", attach_ids, schema
        )


def _partition_words(blocks: DataFrame, n_shards: int, *columns: str) -> DataFrame:
    """Partition each block's ``words``, and any parallel columns, into shards by word hash."""

    def scatter_block(block: pa.RecordBatch) -> dict:
        records = dict(zip(columns, unpack(block, *columns)))
        return scatter_records(
            records["words"] % n_shards, records, block["sender"][0].as_py()
        )

    schema = ", ".join(
        ["shard int, sender long", *(f"{name} binary" for name in columns)]
    )
    return map_blocks(
        blocks.select("sender", *columns), scatter_block, schema, weigh=None, size=1
    )
