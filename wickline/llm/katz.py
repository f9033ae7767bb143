"""A trigram model with Katz back-off (Katz, 1987), trained on a full corpus without count cutoffs.

A word observed after a context gets its Good-Turing discounted probability. The discounted mass
is redistributed to the other words, in proportion to their probability in the next lower-order
context. The back-off weight that normalises the distribution is derived from three sums over the
words observed after a context: their discounts (``freed``), their lower-order counts (``below``)
and their lower-order discounts (``freed_below``). Integer counts are stored separately from the
discounts to avoid floating-point cancellation.

The model is stored in tables sharded by an n-gram's last two words (Brants et al., 2007), so one
lookup returns both a trigram and its bigram. Each text block looks up each distinct trigram once
and then scores its tokens locally. To avoid skew, trigrams that end in a hot (very frequent)
bigram are salted across all shards instead, and only that bigram's count is broadcast.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wickline.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    row_sums,
    run_starts,
)
from wickline.llm.blocks import map_blocks, map_groups
from wickline.llm.lexicon import (
    NO_WORD,
    COUNT_HISTOGRAM_SIZE,
    Lexicon,
    spectrum,
    build_token_blocks,
)
from wickline.llm.packing import (
    scatter_records,
    distinct_records,
    find_records,
    look_up,
    pack,
    gather_replies,
    build_replies,
    unpack,
)
from wickline.llm.tables import Store, materialize_table, scratch_tables
from wickline.session import get_shuffle_partitions

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
SHARD_TOKENS = 1 << 20
_MOST_HOT_PAIRS = 1 << 20
# Minimum number of slots per hot bigram in the bitmap that prefilters hot key lookups.
_SIEVE_CELLS = 64
# Texts are scored in batches, so that only one batch's lookup requests are on disk at a time.
_FEWEST_WAVES = 4
_WORDS = ("first", "middle", "last")
_SUMS = ("freed", "below", "freed_below")
_CONTEXT = ("context_middle", "context_last")


class _Ngrams(NamedTuple):
    """N-grams as columns of word ids. Lower-order n-grams are left-padded with ``NO_WORD``."""

    first: np.ndarray
    middle: np.ndarray
    last: np.ndarray

    @classmethod
    def unpacked(cls, packed: pa.Table | pa.RecordBatch) -> _Ngrams:
        return cls(*unpack(packed, *cls._fields))

    @classmethod
    def ending(cls, *words: np.ndarray) -> _Ngrams:
        return cls(*[np.full_like(words[0], NO_WORD)] * (3 - len(words)), *words)

    def take(self, indices: np.ndarray) -> _Ngrams:
        return _Ngrams(*(column[indices] for column in self))

    def distinct(self, *others: _Ngrams) -> tuple[_Ngrams, np.ndarray]:
        """Return the deduplicated union with ``others``, sorted by last word, and inverse indices."""
        combined = _Ngrams(*map(np.concatenate, zip(self, *others))) if others else self
        unique_idx, inverse = distinct_records(*reversed(combined))
        return combined.take(unique_idx), inverse

    def pair_keys(self) -> np.ndarray:
        return mix64(
            self.middle.view(np.uint64) * GOLDEN_RATIO_64 + self.last.view(np.uint64)
        )


class _ShardRouting(NamedTuple):
    """The number of shards, and the keys and counts of bigrams too frequent for a single shard."""

    shards: int
    hot_keys: np.ndarray
    hot_counts: np.ndarray

    def hot_pairs(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot bigrams in ``keys``, and their counts."""
        bitmap = np.zeros(_SIEVE_CELLS << len(self.hot_keys).bit_length(), bool)
        bitmap[self.hot_keys.view(np.int64) & (len(bitmap) - 1)] = True
        candidates = np.flatnonzero(bitmap[keys.view(np.int64) & (len(bitmap) - 1)])
        (counts,) = look_up(keys[candidates], self.hot_keys, self.hot_counts)
        return candidates[counts > 0], counts[counts > 0]

    def shard_of(self, ngrams: _Ngrams) -> np.ndarray:
        keys = ngrams.pair_keys()
        hot_idx, _ = self.hot_pairs(keys)
        keys[hot_idx] += ngrams.first[hot_idx].view(np.uint64) * GOLDEN_RATIO_64
        # Multiply-shift on the upper 32 bits of a key is much cheaper than a modulo.
        keys >>= 32
        keys *= np.uint64(self.shards)
        keys >>= 32
        return keys.view(np.int64)

    def pair_counts(
        self, ngrams: _Ngrams, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sorted row's suffix bigram count, and one index per bigram the shard owns."""
        starts = np.flatnonzero(run_starts(ngrams.middle, ngrams.last))
        offsets = np.append(starts, len(counts))
        bigrams = ngrams.take(starts)
        totals = np.diff(sizes_to_offsets(counts)[offsets])
        hot_idx, hot_counts = self.hot_pairs(bigrams.pair_keys())
        totals[hot_idx] = hot_counts
        remote_idx = hot_idx[bigrams.first[hot_idx] != NO_WORD]
        return np.repeat(totals, np.diff(offsets)), np.delete(starts, remote_idx)


@dataclass(frozen=True)
class KatzModel:
    """A model's partitioned tables and the global statistics that every task needs."""

    lexicon: Lexicon
    # One row per shard: its n-grams with their counts, and its contexts with their back-off sums.
    ngrams: DataFrame
    routing: Broadcast
    # Discounts indexed by count, for unigrams, bigrams and trigrams.
    discounts: Sequence[np.ndarray]
    n_tokens: int
    n_words: int
    freed_for_unknown: float


def good_turing_discounts(count_histogram: Sequence[int]) -> np.ndarray:
    """Compute the discount to subtract from each count, given a histogram of n-gram counts.

    The last entry covers all reliable counts. A count with an invalid estimate, which can occur
    with small or very repetitive corpora, is not discounted either.
    """
    n = count_histogram
    discounts = np.zeros(MAX_DISCOUNTED + 2)
    cutoff_mass = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED + 1]
    for count in range(1, MAX_DISCOUNTED + 1):
        if n[count] and n[1] > cutoff_mass:
            estimate = (count + 1) * n[count + 1] / n[count]
            discount = (count - estimate) * n[1] / (n[1] - cutoff_mass)
            discounts[count] = discount if 0 < discount < count else 0
    return discounts


def train_katz(documents: DataFrame, shard_tokens: int = SHARD_TOKENS) -> KatzModel:
    """Count all unigrams, bigrams and trigrams in the documents, and normalise all contexts.

    One shard is created per ``shard_tokens`` tokens, which bounds task memory and does not affect
    the scores. Null text is treated as empty, and duplicate rows are counted each time.
    """
    with scratch_tables(documents.sparkSession, "trigrams") as store:
        lexicon, n_tokens, routing, counts = _count_corpus(
            documents, shard_tokens, store
        )
        n_words, *unigram_histogram = lexicon.table.agg(
            F.sum("n_words"), *_sum_count_histograms("spectrum")
        ).first()
        higher_order = counts.agg(
            *_sum_count_histograms("pair_spectrum"), *_sum_count_histograms("spectrum")
        ).first()
        histograms = (
            unigram_histogram,
            higher_order[:COUNT_HISTOGRAM_SIZE],
            higher_order[COUNT_HISTOGRAM_SIZE:],
        )
        discounts = [good_turing_discounts(histogram) for histogram in histograms]
        ngrams = materialize_table(
            _with_contexts(counts, routing, discounts), "ngrams", lexicon.shards
        )
    oov_mass = float(
        sum(n * discount for n, discount in zip(unigram_histogram, discounts[0]))
    )
    return KatzModel(
        lexicon, ngrams, routing, discounts, n_tokens, n_words or 0, oov_mass
    )


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    The score is the log10 probability of the text's words and its end-of-sequence (EOS) token. The
    base score is the same under a unigram model with add-one smoothing. All out-of-vocabulary words
    are treated as one word, which receives the discounted unigram mass. A context with no
    discounted mass gets a pseudocount of one for an unseen word, so no text has zero probability.
    A model trained on an empty corpus gives every text a score of 0.

    Null or empty text is scored as a single EOS token. Null ids and duplicate rows are preserved;
    other columns are dropped.
    """
    spark = documents.sparkSession
    with scratch_tables(spark, "blocks") as store:
        blocks = store(build_token_blocks(documents))
        n_batches = max(
            _FEWEST_WAVES,
            _count_tokens(blocks) // (model.lexicon.shards * SHARD_TOKENS),
        )
        fractions = [batch / n_batches for batch in range(1, n_batches + 1)]
        quantiles = blocks.approxQuantile("sender", fractions, 0.1 / n_batches)
        boundaries = [-1, *sorted(set(map(int, quantiles)))[:-1], 2**63 - 1]
        scored_batches = []
        for lower, upper in zip(boundaries, boundaries[1:]):
            with scratch_tables(spark, "wave") as store_batch:
                batch = blocks.where(col("sender").between(lower + 1, upper))
                encoded = store_batch(model.lexicon.number(batch))
                scored_batches.append(
                    materialize_table(_score_blocks(encoded, model), "scores")
                )
    return functools.reduce(DataFrame.union, scored_batches)


def _count_corpus(documents: DataFrame, shard_tokens: int, store: Store) -> tuple:
    """Return the lexicon, the token count, the shard routing and the stored trigram counts."""
    spark = documents.sparkSession
    with scratch_tables(spark, "numbered") as store_encoded:
        with scratch_tables(spark, "blocks") as store_blocks:
            blocks = store_blocks(build_token_blocks(documents))
            n_tokens = _count_tokens(blocks)
            n_shards = max(
                get_shuffle_partitions(spark), math.ceil(n_tokens / shard_tokens)
            )
            lexicon = Lexicon.of(blocks, n_shards)
            encoded = store_encoded(lexicon.number(blocks))
        routing = spark.sparkContext.broadcast(
            _build_routing(encoded, n_tokens, n_shards)
        )
        return (
            lexicon,
            n_tokens,
            routing,
            store(_count_trigrams(encoded, routing), n_shards),
        )


def _packed_schema(*columns: str) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in columns)])


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def _sum_count_histograms(column: str) -> list:
    return [
        coalesce(F.sum(col(column)[count]), lit(0))
        for count in range(COUNT_HISTOGRAM_SIZE)
    ]


def _lookup_discounts(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, len(discounts) - 1)]


def _extract_token_ngrams(
    block: pa.Table | pa.RecordBatch,
) -> tuple[_Ngrams, np.ndarray]:
    """Return the n-gram ending at each token of an encoded block, and the token's unigram count.

    An EOS token also marks the start of the next text, and is the only context of its first token.
    """
    tokens, ids, counts, lengths = unpack(block, "tokens", "ids", "counts", "lengths")
    last = ids[tokens]
    first = np.roll(last, 2)
    first[sizes_to_offsets(lengths)[:-1]] = NO_WORD
    return _Ngrams(first, np.roll(last, 1), last), counts[tokens]


def _build_routing(blocks: DataFrame, n_tokens: int, n_shards: int) -> _ShardRouting:
    """Find hot bigrams that would fill a quarter of a shard. The threshold bounds their number."""
    threshold = n_tokens / min(4 * n_shards, _MOST_HOT_PAIRS)

    def count_candidates(block: pa.RecordBatch) -> dict:
        ngrams, unigram_counts = _extract_token_ngrams(block)
        is_frequent = unigram_counts > threshold
        bigrams, inverse = _Ngrams.ending(
            *ngrams.take(is_frequent & np.roll(is_frequent, 1))[1:]
        ).distinct()
        return {"pair": bigrams.pair_keys().view(np.int64), "n": np.bincount(inverse)}

    partials = map_blocks(
        blocks, count_candidates, "pair long, n long", weigh=None, size=1
    )
    hot_bigrams = (
        partials.groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .where(col("n") > threshold)
        .toArrow()
    )
    return _ShardRouting(
        n_shards,
        hot_bigrams["pair"].to_numpy().view(np.uint64),
        hot_bigrams["n"].to_numpy(),
    )


def _count_trigrams(blocks: DataFrame, routing: Broadcast) -> DataFrame:
    """Return one row per shard: n-grams, their ``count`` and their last word's count (``word``)."""

    def deduplicate_values(inverse: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.empty(inverse.max() + 1, np.int64)
        result[inverse] = values
        return result

    def count_block(block: pa.RecordBatch) -> dict:
        ngrams, unigram_counts = _extract_token_ngrams(block)
        # Add a zero-count row to each hot bigram's owning shard, which serves lookups for it.
        hot_idx, _ = routing.value.hot_pairs(ngrams.pair_keys())
        distinct, inverse = ngrams.distinct(_Ngrams.ending(*ngrams.take(hot_idx)[1:]))
        counts = np.bincount(
            inverse[: len(unigram_counts)], minlength=len(distinct.last)
        )
        records = {
            "count": counts,
            "word": deduplicate_values(
                inverse, np.append(unigram_counts, unigram_counts[hot_idx])
            ),
        }
        return scatter_records(
            routing.value.shard_of(distinct), distinct._asdict() | records
        )

    def merge_counts(partials: pa.Table) -> dict:
        ngrams, inverse = _Ngrams.unpacked(partials).distinct()
        counts, unigram_counts = unpack(partials, "count", "word")
        counts = np.bincount(inverse, counts).astype(np.int64)
        bigram_counts, bigram_idx = routing.value.pair_counts(ngrams, counts)
        columns = ngrams._asdict() | {
            "count": counts,
            "word": deduplicate_values(inverse, unigram_counts),
        }
        return {name: pack(values) for name, values in columns.items()} | {
            "shard": [partials["shard"][0].as_py()],
            "spectrum": spectrum(counts[ngrams.first != NO_WORD]),
            "pair_spectrum": spectrum(bigram_counts[bigram_idx]),
        }

    schema = _packed_schema(*_WORDS, "count", "word")
    partials = map_blocks(blocks, count_block, schema, weigh=None, size=1)
    histogram_schema = "spectrum array<long>, pair_spectrum array<long>"
    return map_groups(
        [partials], "shard", merge_counts, f"{schema}, {histogram_schema}"
    )


def _with_contexts(
    counts: DataFrame, routing: Broadcast, discounts: Sequence
) -> DataFrame:
    """Add each shard's one- and two-word contexts, with the sums for their back-off weights."""

    def sum_by_context(inverse: np.ndarray, terms: Sequence[np.ndarray]) -> dict:
        return {
            name: np.bincount(inverse, x).astype(x.dtype)
            for name, x in zip(_SUMS, terms)
        }

    def compute_partial_sums(shard: pa.RecordBatch) -> dict:
        ngrams, (count, unigram_count) = _Ngrams.unpacked(shard), unpack(
            shard, "count", "word"
        )
        bigram_count, bigram_idx = routing.value.pair_counts(ngrams, count)
        trigram_idx = np.flatnonzero(ngrams.first != NO_WORD)
        trigram_contexts = _Ngrams.ending(
            ngrams.first[trigram_idx], ngrams.middle[trigram_idx]
        )
        contexts, inverse = trigram_contexts.distinct(
            _Ngrams.ending(ngrams.middle[bigram_idx])
        )
        terms = (
            np.append(
                _lookup_discounts(discounts[2], count[trigram_idx]),
                _lookup_discounts(discounts[1], bigram_count[bigram_idx]),
            ),
            np.append(bigram_count[trigram_idx], unigram_count[bigram_idx]),
            np.append(
                _lookup_discounts(discounts[1], bigram_count[trigram_idx]),
                _lookup_discounts(discounts[0], unigram_count[bigram_idx]),
            ),
        )
        records = dict(zip(_CONTEXT, contexts[1:])) | sum_by_context(inverse, terms)
        return scatter_records(routing.value.shard_of(contexts), records)

    def merge_sums(partials: pa.Table, shard: pa.Table) -> dict:
        contexts, inverse = _Ngrams.ending(*unpack(partials, *_CONTEXT)).distinct()
        columns = dict(zip(_CONTEXT, contexts[1:])) | sum_by_context(
            inverse, unpack(partials, *_SUMS)
        )
        return {
            "shard": [(partials if len(partials) else shard)["shard"][0].as_py()],
            **{
                name: shard[name].to_pylist() or pack(np.zeros(0, int))
                for name in ngram_columns
            },
            **{name: pack(values) for name, values in columns.items()},
        }

    ngram_columns = (*_WORDS, "count")
    partials = map_blocks(
        counts,
        compute_partial_sums,
        _packed_schema(*_CONTEXT, *_SUMS),
        weigh=None,
        size=1,
    )
    schema = _packed_schema(*ngram_columns, *_CONTEXT, *_SUMS)
    return map_groups(
        [partials, counts.select("shard", *ngram_columns)], "shard", merge_sums, schema
    )


class _OrderStats(NamedTuple):
    """Statistics of each token's n-gram and its context, for one n-gram order."""

    count: np.ndarray
    discount: np.ndarray
    context_count: np.ndarray
    freed: np.ndarray
    below: np.ndarray | None = None
    freed_below: np.ndarray | None = None

    @property
    def extra(self) -> np.ndarray:
        """A pseudocount of one for contexts that would otherwise leave no mass for unseen words."""
        return self.freed == 0


def _backoff_probabilities(order_stats: Sequence[_OrderStats]) -> np.ndarray:
    """Compute each token's probability at the highest order, backing off to the lower orders."""
    *lower_orders, stats = order_stats
    total = stats.context_count + stats.extra
    unseen_prob = (stats.freed + stats.extra) / total
    if lower_orders:
        lower_total = lower_orders[-1].context_count + lower_orders[-1].extra
        weight = (
            unseen_prob * lower_total / (lower_total - stats.below + stats.freed_below)
        )
        unseen_prob = weight * _backoff_probabilities(lower_orders)
    return np.where(
        stats.count > 0, (stats.count - stats.discount) / total, unseen_prob
    )


def _build_lookup_requests(
    block: pa.Table, ngrams: _Ngrams, routing: _ShardRouting
) -> tuple[_Ngrams, tuple]:
    """Return a block's lookup keys and each token's unigram, bigram and trigram index into them."""
    hot_idx, _ = routing.hot_pairs(ngrams.pair_keys())
    tokens, ids = unpack(block, "tokens", "ids")
    lookup_keys, inverse = ngrams.distinct(
        _Ngrams.ending(*ngrams.take(hot_idx)[1:]), _Ngrams.ending(ids)
    )
    trigram_idx, hot_bigram_idx, unigram_idx = np.split(
        inverse, [len(ngrams.last), len(ngrams.last) + len(hot_idx)]
    )
    bigram_idx = trigram_idx.copy()
    bigram_idx[hot_idx] = hot_bigram_idx
    return lookup_keys, (unigram_idx[tokens], bigram_idx, trigram_idx)


def _score_blocks(blocks: DataFrame, model: KatzModel) -> DataFrame:
    routing = model.routing
    discounts = model.discounts
    n_tokens = model.n_tokens
    n_words = model.n_words
    oov_mass = model.freed_for_unknown
    reply_columns = ("count", "pair", *_SUMS)

    def build_requests(block: pa.RecordBatch) -> dict:
        lookup_keys, _ = _build_lookup_requests(
            block, _extract_token_ngrams(block)[0], routing.value
        )
        return scatter_records(
            routing.value.shard_of(lookup_keys),
            lookup_keys._asdict(),
            block["sender"][0].as_py(),
        )

    def lookup_ngrams(requests: pa.Table, shard: pa.Table) -> dict:
        lookup_keys = _Ngrams.unpacked(requests)
        ngrams = _Ngrams.unpacked(shard)
        (counts,) = unpack(shard, "count")
        bigram_idx, trigram_idx = find_records(ngrams[::-1], lookup_keys[::-1])
        (context_idx,) = find_records(unpack(shard, *_CONTEXT[::-1]), lookup_keys[::-1])
        matches = [
            (counts, trigram_idx),
            (routing.value.pair_counts(ngrams, counts)[0], bigram_idx),
        ]
        matches += [(sums, context_idx) for sums in unpack(shard, *_SUMS)]
        results = (np.append(values, 0)[indices] for values, indices in matches)
        return build_replies(requests, "last", dict(zip(reply_columns, results)))

    def score_block(block: pa.Table, replies: pa.Table) -> dict:
        (ngrams, unigram_counts), (lengths,) = _extract_token_ngrams(block), unpack(
            block, "lengths"
        )
        lookup_keys, (unigram_idx, bigram_idx, trigram_idx) = _build_lookup_requests(
            block, ngrams, routing.value
        )
        trigram_counts, bigram_counts, *sums = gather_replies(
            replies, routing.value.shard_of(lookup_keys), *reply_columns
        )
        trigram_counts, bigram_counts = (
            trigram_counts[trigram_idx],
            bigram_counts[bigram_idx],
        )
        # A token's contexts are the unigram and the bigram ending at the previous token.
        bigram_context = [
            np.roll(x, 1)
            for x in (unigram_counts, *(values[unigram_idx] for values in sums))
        ]
        trigram_context = [
            np.roll(x, 1)
            for x in (bigram_counts, *(values[bigram_idx] for values in sums))
        ]
        for values in (trigram_counts, *trigram_context):
            values[ngrams.first == NO_WORD] = 0
        order_stats = (
            _OrderStats(
                unigram_counts,
                _lookup_discounts(discounts[0], unigram_counts),
                n_tokens,
                oov_mass,
            ),
            _OrderStats(
                bigram_counts,
                _lookup_discounts(discounts[1], bigram_counts),
                *bigram_context,
            ),
            _OrderStats(
                trigram_counts,
                _lookup_discounts(discounts[2], trigram_counts),
                *trigram_context,
            ),
        )
        offsets = sizes_to_offsets(lengths)
        return {
            "doc_id": block["doc_ids"].combine_chunks().flatten(),
            "n_tokens": lengths,
            "n_known": row_sums(unigram_counts > 0, offsets),
            "base_score": row_sums(
                np.log10((unigram_counts + 1) / (n_tokens + n_words + 1)), offsets
            ),
            "score": row_sums(np.log10(_backoff_probabilities(order_stats)), offsets),
        }

    request_schema, reply_schema = (
        f"sender long, {_packed_schema(*names)}" for names in (_WORDS, reply_columns)
    )
    requests = map_blocks(blocks, build_requests, request_schema, weigh=None, size=1)
    replies = map_groups([requests, model.ngrams], "shard", lookup_ngrams, reply_schema)
    score_schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return map_groups([blocks, replies], "sender", score_block, score_schema)
