"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), without count cutoffs.

All models share one table, which is sharded by n-gram hash and never collected to the driver. Each
text block looks up each of its distinct n-grams once and then scores its tokens locally. This
limits skew: even a frequent n-gram costs its shard at most one request per block.

Training runs from the highest n-gram order to the lowest. A shard sums an n-gram's counts and sends
the total to exactly one of the blocks that contain it. That block adds it to the statistics of the
n-gram's context, and increments the continuation count of its lower-order suffix.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from wickline.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    list_array,
    mix64,
    row_sums,
    run_starts,
)
from wickline.llm.blocks import map_blocks, map_groups, sanitized_text
from wickline.llm.lexicon import BLOCK_BYTES
from wickline.llm.packing import (
    distinct_records,
    pack,
    pack_sorted,
    build_replies,
    unpack,
    unpack_sorted,
)
from wickline.llm.tables import DOCUMENT_KEY, Store, materialize_table, scratch_tables
from wickline.llm.words import TokenizedTexts, append_eos_tokens
from wickline.session import get_shuffle_partitions

ORDER = 3
# The lowest order is interpolated with a uniform distribution over this many words. A fixed size
# gives out-of-vocabulary words a similar penalty in small and large models.
OPEN_VOCABULARY_SIZE = 10_000_000
SHARD_TOKENS = 1 << 20
# Texts are scored in batches, so that only one batch's lookup requests are on disk at a time.
SCORING_BATCH_BYTES = 64 << 20
_MAX_SCORING_BATCHES = 8
_FOLDS = (0, 1)
# A histogram holds the sum of the counts, followed by how many of them are 1, 2, 3, 4 and 5+.
_HISTOGRAM_SIZE = 6
# The number of words that follow a context once, twice and 3+ times, and the sum of their counts in
# excess of three. These small integers pack much more compactly than the sums derived from them.
_SUCCESSOR_COUNT_COLUMNS = ("once", "twice", "more", "beyond")


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts for the models by lowercasing and splitting on whitespace."""
    return TokenizedTexts.of(pc.utf8_lower(texts))


class _OrderStats(NamedTuple):
    """Discounts and start context sums for one n-gram order, by fold and model.

    The start context is the context of a text's first token. For unigrams, every token has it.
    """

    discounts: np.ndarray
    total: np.ndarray
    held_back: np.ndarray
    has_text: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, n_models: int) -> _OrderStats:
        """Estimate the statistics from the count histograms (``tallies``) of all shards."""
        histograms = np.zeros((len(_FOLDS), n_models, 2, _HISTOGRAM_SIZE))
        for pos, n in (
            table.select(posexplode("tallies")).groupBy("pos").sum("col").collect()
        ):
            histograms.flat[pos] = n
        n = histograms.sum(axis=2)
        start_histogram = histograms[:, :, 1]
        counts = np.arange(1, 4)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = n[..., 1:2] / (n[..., 1:2] + 2 * n[..., 2:3])
            estimate = counts - (counts + 1) * ratio * (n[..., 2:5] / n[..., 1:4])
        discounts = np.zeros((len(_FOLDS), n_models, 4))
        # Fall back to half the count when there are too few n-grams for a valid estimate.
        discounts[..., 1:] = np.where(
            (estimate > 0) & (estimate < counts), estimate, counts / 2
        )
        backoff_mass = (
            start_histogram * discounts[..., np.minimum(np.arange(_HISTOGRAM_SIZE), 3)]
        ).sum(axis=2)
        return cls(
            discounts,
            *_context_sums(start_histogram[..., 0], backoff_mass),
            start_histogram[..., 0] > 0,
        )

    def sums(
        self, fold: int, model_ids: np.ndarray, successor_counts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total count and back-off mass (rounded to float32) of non-start contexts."""
        n1, n2, n3_plus, excess = successor_counts
        discounts = self.discounts[fold].T
        backoff_mass = sum(
            n * discounts[k][model_ids] for k, n in enumerate((n1, n2, n3_plus), 1)
        )
        total, backoff_mass = _context_sums(
            n1 + 2 * n2 + 3 * n3_plus + excess, backoff_mass
        )
        return total, backoff_mass.astype(np.float32).astype(float)


class _Tokens(NamedTuple):
    """The tokens of a block: their hashes, their model ids and the text offsets."""

    hashes: np.ndarray
    models: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, block: pa.Table | pa.RecordBatch, model_names: Sequence[str]
    ) -> _Tokens:
        words, tokens, lengths = unpack(block, "words", "tokens", "lengths")
        model_ids = (
            pc.index_in(block["model"][0].values, pa.array(model_names))
            .to_numpy()
            .astype(np.intp)
        )
        return cls(
            words.view(np.uint64)[tokens],
            np.repeat(model_ids, lengths),
            sizes_to_offsets(lengths),
        )

    def keys(self, order: int) -> Iterator[np.ndarray]:
        """Yield a hash of each token's model and n-gram, for each n-gram length in ascending order.

        The lowest bit is reserved for the fold. Texts are padded with start markers.
        """
        contexts = np.empty_like(self.hashes)
        for length in range(1, order + 1):
            start_idx = self.opening(length)
            contexts[start_idx] = self.models[start_idx] << 32 | length
            ngram_hashes = mix64(contexts * GOLDEN_RATIO_64 + self.hashes)
            yield (ngram_hashes >> 2 << 1).view(np.int64)
            contexts = np.roll(ngram_hashes, 1)

    def opening(self, length: int) -> np.ndarray | slice:
        """Return the positions of the tokens whose context contains no words."""
        return self.bounds[:-1] if length > 1 else slice(None)


@dataclass(frozen=True, eq=False)
class NgramModels(Mapping[str, "NgramModel"]):
    """Models by name, with their partitioned table and the global statistics every task needs."""

    names: Sequence[str]
    # One row per shard: its sorted keys, counts and successor counts for each n-gram order.
    table: DataFrame
    shards: int
    levels: Sequence[_OrderStats]

    def __getitem__(self, name: str) -> NgramModel:
        if name not in self.names:
            raise KeyError(name)
        return NgramModel(self, name)

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


class NgramModel(NamedTuple):
    """A single model, for ad hoc scoring of a few texts. Use ``score_texts`` for a DataFrame."""

    models: NgramModels
    name: str

    def perplexities(
        self, word_hashes: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each text's perplexity from ragged word hashes, including its EOS token."""
        ids = np.arange(len(word_counts))
        model_names = pa.repeat(self.name, len(word_counts))
        columns = {
            "shard": [0],
            "model": list_array(model_names, np.array([0, len(word_counts)])),
        }
        columns |= dict.fromkeys(DOCUMENT_KEY, [ids]) | _pack_tokens(
            word_hashes, word_counts
        )
        block = self.models.table.sparkSession.createDataFrame(pa.table(columns))
        return (
            _score_blocks(block, self.models, 1)
            .toArrow()
            .sort_by("id")["perplexity"]
            .to_numpy()
        )


def train_kneser_ney(
    texts: DataFrame, order: int = ORDER, shard_tokens: int = SHARD_TOKENS
) -> NgramModels:
    """Train one model per distinct value of the ``model`` column, on the ``text`` of its rows.

    An optional ``half`` column of 0 or 1 splits the rows into two folds that are trained
    separately; scoring returns the higher of their perplexities. Null text is treated as empty, and
    duplicate rows are counted each time. One shard is created per ``shard_tokens`` tokens, which
    bounds task memory and does not affect the results.
    """
    spark = texts.sparkSession
    fold = (col("half") if "half" in texts.columns else lit(0)).alias("half")
    # Texts of the same model and fold share words and n-grams, which a block stores and sends once.
    texts = texts.select("model", fold, sanitized_text()).sortWithinPartitions(
        "model", "half"
    )
    tables, order_stats, table = [], [], None
    with scratch_tables(spark, "blocks") as store:
        blocks, n_tokens = _store_blocks(texts, store)
        model_names = sorted(
            name for (name,) in blocks.select(explode("model")).distinct().collect()
        )
        n_shards = max(
            get_shuffle_partitions(spark), math.ceil(n_tokens / shard_tokens)
        )
        for length in range(order, 0, -1):
            partials = _partial_counts(blocks, table, model_names, n_shards, length)
            merged = _merge_partial_counts(
                partials, _value_columns(length, order), len(model_names)
            )
            table = materialize_table(merged, "ngrams", n_shards)
            order_stats.insert(0, _OrderStats.of(table, len(model_names)))
            select_exprs = (
                f"{name} AS {name}_{length}"
                for name in ("key", *_value_columns(length, order))
            )
            tables.append(table.selectExpr("shard", *select_exprs).hint("merge"))
    joined = functools.reduce(lambda left, right: left.join(right, "shard"), tables)
    return NgramModels(model_names, joined, n_shards, order_stats)


def score_texts(
    texts: DataFrame,
    models: NgramModels,
    wave_bytes: int = SCORING_BATCH_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Compute the ``perplexity`` for each row of ``DOCUMENT_KEY``, ``model`` and ``text``.

    Each row must name one of the models. ``wave_bytes`` is the target text size of a scoring batch,
    and ``shard_tokens`` bounds the lookups a task handles at once. Neither affects the results.
    """
    texts = texts.select(*DOCUMENT_KEY, "model", "text")
    scored_batches = []
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_batches = min(_MAX_SCORING_BATCHES, math.ceil(n_bytes / wave_bytes))
    for batch_id in range(n_batches):
        with scratch_tables(texts.sparkSession, "wave") as store:
            batch = texts.where(pmod(xxhash64("id"), n_batches) == batch_id).fillna(
                "", "text"
            )
            blocks, n_tokens = _store_blocks(batch, store)
            n_replicas = math.ceil(n_tokens / (models.shards * shard_tokens))
            scored_batches.append(
                materialize_table(
                    _score_blocks(blocks, models, n_replicas), "perplexities"
                )
            )
    return functools.reduce(DataFrame.union, scored_batches)


def _value_columns(length: int, order: int) -> tuple[str, ...]:
    """Return the value columns stored for an n-gram length. All are zero for an unseen n-gram."""
    return ("count", *_SUCCESSOR_COUNT_COLUMNS) if length < order else ("count",)


def _context_sums(
    total: np.ndarray, backoff_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Adjust the sums so that a context with no successors backs off fully to the lower order."""
    return total + (total == 0), backoff_mass + (total == 0)


def _packed_schema(*columns: str) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in columns)])


def _pack_tokens(word_hashes: np.ndarray, word_counts: np.ndarray) -> dict:
    """Dictionary-encode a block as distinct ``words`` and ``tokens`` indices, with text lengths."""
    tokens, offsets = append_eos_tokens(word_hashes >> np.uint64(1), word_counts)
    encoded = pa.array(tokens).dictionary_encode()
    return {
        "size": [len(tokens)],
        "lengths": pack(np.diff(offsets)),
        "tokens": pack(encoded.indices.to_numpy()),
        "words": pack(encoded.dictionary.to_numpy()),
    }


def _store_blocks(texts: DataFrame, store: Store) -> tuple[DataFrame, int]:
    """Tokenize and store the texts as one row per block. Return the blocks and the token count.

    Other columns are passed through as arrays. A block's id is its ``shard`` in this table, so
    replies are routed to the partition that holds the block.
    """
    passthrough_columns = {
        name: dtype for name, dtype in texts.dtypes if name != "text"
    }

    def tokenize(block: pa.RecordBatch) -> dict:
        words = tokenize_words(block["text"])
        offsets = np.array([0, len(block)])
        array_columns = {
            name: list_array(block[name], offsets) for name in passthrough_columns
        }
        return array_columns | _pack_tokens(words.hashes(), words.counts)

    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in passthrough_columns.items()
    )
    schema += ", size long, lengths binary, tokens binary, words binary"
    blocks = map_blocks(texts, tokenize, schema, size=BLOCK_BYTES)
    blocks = blocks.withColumn("shard", monotonically_increasing_id())
    blocks = store(blocks, get_shuffle_partitions(texts.sparkSession))
    return blocks, blocks.agg(F.sum("size")).first()[0] or 0


def _shard_bounds(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Partition sorted keys into equal-width ranges. Both folds of an n-gram share a range."""
    return np.append(
        np.searchsorted(keys, np.arange(n_shards) * (2**62 // n_shards) * 2), len(keys)
    )


def _routing_columns(block: pa.Table | pa.RecordBatch, n_shards: int) -> dict:
    return {
        "shard": np.arange(n_shards),
        "sender": np.full(n_shards, block["shard"][0].as_py()),
    }


def _route_to_senders(replies: DataFrame) -> DataFrame:
    """Re-key replies by the requesting block. The replying shard becomes the ``origin``."""
    return replies.withColumnRenamed("shard", "origin").withColumnRenamed(
        "sender", "shard"
    )


def _partial_counts(
    blocks: DataFrame,
    higher_order: DataFrame | None,
    model_names: Sequence[str],
    n_shards: int,
    length: int,
) -> DataFrame:
    """Compute per-block counts for one n-gram length, given the table of the next higher order.

    An n-gram's ``kind`` is twice its model id, plus one if it has the start context.
    """

    def count_block(
        block: pa.Table | pa.RecordBatch, replies: pa.Table | None = None
    ) -> dict:
        tokens, terms = _Tokens.of(block, model_names), {"count": None}
        folds = np.repeat(block["half"][0].values.to_numpy(), np.diff(tokens.bounds))
        keys_by_length = list(tokens.keys(length + (replies is not None)))
        if replies is not None:
            higher_counts, (unique_idx, _) = np.zeros(len(folds)), distinct_records(
                keys_by_length.pop() | folds
            )
            (higher_counts[unique_idx],) = unpack(replies.sort_by("origin"), "told")
            next_counts = np.roll(higher_counts, -1)
            next_counts[tokens.bounds[1:] - 1] = 0
            successor_counts = (
                next_counts == 1,
                next_counts == 2,
                next_counts > 2,
                np.maximum(next_counts - 3, 0),
            )
            terms = {
                "count": higher_counts > 0,
                **dict(zip(_SUCCESSOR_COUNT_COLUMNS, successor_counts)),
            }
        keys = keys_by_length.pop() | folds
        kinds = tokens.models * 2
        kinds[tokens.opening(length)] += 1
        unique_idx, inverse = distinct_records(keys)
        records = {
            name: np.bincount(inverse, term).astype(np.int64)
            for name, term in terms.items()
        }
        keys, records["kind"] = keys[unique_idx], kinds[unique_idx]
        offsets = _shard_bounds(keys, n_shards)
        packed = {name: pack(values, offsets) for name, values in records.items()}
        return (
            _routing_columns(block, n_shards)
            | packed
            | {"key": pack_sorted(keys, offsets)}
        )

    packed_columns = (
        "key",
        "kind",
        "count",
        *(() if higher_order is None else _SUCCESSOR_COUNT_COLUMNS),
    )
    schema = f"sender long, {_packed_schema(*packed_columns)}"
    if higher_order is None:
        return map_blocks(blocks, count_block, schema, weigh=None, size=1)
    replies = _route_to_senders(
        higher_order.select("shard", inline(arrays_zip("sender", "told")))
    )
    return map_groups([blocks, replies], "shard", count_block, schema)


def _merge_partial_counts(
    partials: DataFrame, value_columns: Sequence[str], n_models: int
) -> DataFrame:
    """Return one row per shard: n-grams, histograms and the totals (``told``) per ``sender``."""

    def merge_counts(shard: pa.Table) -> dict:
        keys, (kinds,) = unpack_sorted(shard, "key"), unpack(shard, "kind")
        unique_idx, inverse = distinct_records(keys)
        keys, kinds, folds = keys[unique_idx], kinds[unique_idx], keys[unique_idx] & 1
        columns = {
            name: np.bincount(inverse, *unpack(shard, name)).astype(np.int64)
            for name in value_columns
        }
        counts = columns["count"]
        reply_counts = np.zeros(len(inverse), np.int64)
        reply_counts[unique_idx] = counts
        replies = build_replies(shard, "key", {"told": reply_counts})
        bin_offsets = (folds * n_models * 2 + kinds) * _HISTOGRAM_SIZE
        n_bins = len(_FOLDS) * n_models * 2 * _HISTOGRAM_SIZE
        histograms = np.bincount(bin_offsets, counts, n_bins).astype(np.int64)
        histograms += np.bincount(
            bin_offsets + np.minimum(counts, _HISTOGRAM_SIZE - 1), minlength=n_bins
        )
        return {name: pack(values) for name, values in columns.items()} | {
            "shard": [shard["shard"][0].as_py()],
            "key": pack_sorted(keys),
            "tallies": [histograms],
            "sender": [replies["sender"]],
            "told": [replies["told"]],
        }

    schema = _packed_schema("key", *value_columns)
    schema += ", tallies array<long>, sender array<long>, told array<binary>"
    return map_groups([partials], "shard", merge_counts, schema)


def _score_blocks(blocks: DataFrame, models: NgramModels, n_replicas: int) -> DataFrame:
    """Compute perplexities, using ``n_replicas`` per shard to spread the load on a small model."""
    model_names = models.names
    n_shards = models.shards
    order_stats = models.levels
    order = len(models.levels)
    lengths = range(1, order + 1)

    def get_reply_columns(length: int, fold: int) -> list[str]:
        return [f"{name}_{length}_{fold}" for name in _value_columns(length, order)]

    def build_requests(block: pa.RecordBatch) -> dict:
        requests = _routing_columns(block, n_shards)
        for length, keys in enumerate(_Tokens.of(block, model_names).keys(order), 1):
            keys.sort()
            keys = keys[run_starts(keys)]
            requests[f"asked_{length}"] = pack_sorted(
                keys, _shard_bounds(keys, n_shards)
            )
        return requests

    def lookup_ngrams(requests: pa.Table, shard: pa.Table) -> dict:
        replies = {}
        for length in lengths:
            lookup_keys = unpack_sorted(requests, f"asked_{length}")
            keys = unpack_sorted(shard, f"key_{length}")
            columns = [
                np.append(*unpack(shard, f"{name}_{length}"), 0)
                for name in _value_columns(length, order)
            ]
            positions = np.searchsorted(keys, lookup_keys)
            keys = np.append(keys, -1)
            results = {}
            for fold in _FOLDS:
                found = keys[positions] == lookup_keys + fold
                indices = (positions + 1) * found - 1
                results.update(
                    zip(
                        get_reply_columns(length, fold),
                        (values[indices] for values in columns),
                    )
                )
                positions += found
            replies |= build_replies(requests, f"asked_{length}", results)
        return replies

    def score_block(block: pa.Table, replies: pa.Table) -> dict:
        tokens, replies = _Tokens.of(block, model_names), replies.sort_by("origin")
        distinct = [distinct_records(keys) for keys in tokens.keys(order)]

        def iter_token_stats(fold: int) -> Iterator[list[np.ndarray]]:
            for length, (unique_idx, inverse) in zip(lengths, distinct):
                counts, *successor_counts = unpack(
                    replies, *get_reply_columns(length, fold)
                )
                sums = successor_counts and order_stats[length].sums(
                    fold, tokens.models[unique_idx], successor_counts
                )
                yield [values[inverse] for values in (counts, *sums)]

        fold_perplexities = [
            _compute_perplexities(tokens, iter_token_stats(fold), order_stats, fold)
            for fold in _FOLDS
        ]
        passthrough_columns = {
            name: block[name][0].values for name in (*DOCUMENT_KEY, "model")
        }
        return passthrough_columns | {"perplexity": np.max(fold_perplexities, axis=0)}

    request_schema = _packed_schema(*(f"asked_{length}" for length in lengths))
    reply_schema = _packed_schema(
        *(
            name
            for n in lengths
            for fold in _FOLDS
            for name in get_reply_columns(n, fold)
        )
    )
    requests = map_blocks(
        blocks, build_requests, f"sender long, {request_schema}", weigh=None, size=1
    )
    table, group_key = models.table, "shard"
    if n_replicas > 1:
        group_key = "copy"
        first_replica = col("shard").cast("long") * n_replicas
        requests = requests.withColumn(
            group_key, first_replica + pmod(xxhash64("sender"), n_replicas)
        )
        table = table.withColumn(
            group_key, explode(sequence(first_replica, first_replica + n_replicas - 1))
        )
    replies = map_groups(
        [requests, table], group_key, lookup_ngrams, f"sender long, {reply_schema}"
    )
    score_schema = "id long, version long, model string, perplexity double"
    return map_groups(
        [blocks, _route_to_senders(replies)], "shard", score_block, score_schema
    )


def _compute_perplexities(
    tokens: _Tokens,
    token_stats: Iterator[list[np.ndarray]],
    order_stats: Sequence[_OrderStats],
    fold: int,
) -> np.ndarray:
    """Compute each text's perplexity under one fold of its model, or zero if the fold is empty.

    A token's probability is its n-gram's discounted relative frequency, plus the context's back-off
    weight times the token's probability at the next lower order.
    """
    probability = 1 / OPEN_VOCABULARY_SIZE
    sums = np.empty((2, len(tokens.models)))
    for length, (stats, (counts, *context_sums)) in enumerate(
        zip(order_stats, token_stats), 1
    ):
        (total, backoff_mass), start_idx = sums, tokens.opening(length)
        total[start_idx] = stats.total[fold][tokens.models[start_idx]]
        backoff_mass[start_idx] = stats.held_back[fold][tokens.models[start_idx]]
        discount = stats.discounts[fold].take(tokens.models * 4 + np.minimum(counts, 3))
        probability = (counts - discount + backoff_mass * probability) / total
        sums = [np.roll(values, 1) for values in context_sums]
    mean_log_prob = row_sums(np.log(probability), tokens.bounds) / np.diff(
        tokens.bounds
    )
    return (
        np.exp(-mean_log_prob)
        * order_stats[0].has_text[fold][tokens.models[tokens.bounds[:-1]]]
    )
