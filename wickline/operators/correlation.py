"""Pairwise correlation of symbols' minute returns, computed without a self-join.

Symbols are hashed into blocks, and each pair of blocks forms a tile of the correlation matrix. A
tile's task streams through the history one day at a time, accumulates the sufficient statistics
for Pearson correlation as matrix products, and returns only each symbol's top peers. Its memory
use does not grow with the length of the history.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    lag,
    row_number,
    struct,
)

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import DAY, MICROS_PER_SECOND, MINUTE, to_micros
from wickline.operators.history import roll_up
from wickline.operators.series import CANDLE_SERIES, apply_sliding_window
from wickline.session import get_shuffle_partitions

NUM_PEERS = 5
MIN_OVERLAP_MINUTES = 20
MIN_DEVIATION = 1e-9
RANKING_DECIMALS = 8
BLOCK_SYMBOLS = 256


def compute_minute_returns(candles: DataFrame) -> DataFrame:
    """Compute log returns between consecutive minutes, collected into arrays per symbol and day."""

    def with_previous_minute(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "before", lag(struct("minute", "close_price")).over(window)
        )

    minute_candles = roll_up(candles, [MINUTE]).where("close_price > 0")
    minute_expr = (
        f"{to_micros('period_start')} DIV {MINUTE * MICROS_PER_SECOND} AS minute"
    )
    minute_candles = minute_candles.selectExpr(
        "symbol", "period_start AS window_start", minute_expr, "close_price"
    )
    return_struct = f"(pmod(minute, {DAY // MINUTE}) AS at, ln(close_price / before.close_price) AS size)"
    return (
        apply_sliding_window(
            minute_candles, CANDLE_SERIES, with_previous_minute, before=1
        )
        .where("minute = before.minute + 1")
        .groupBy(*CANDLE_SERIES.chunk_keys)
        .agg(*aliased_columns(changes=f"collect_list({return_struct})"))
        .toDF("symbol", "day", "changes")
        .selectExpr("symbol", "day", "changes.at AS minutes", "changes.size AS returns")
    )


def find_correlated_peers(
    candles: DataFrame, peers: int = NUM_PEERS, min_shared: int = MIN_OVERLAP_MINUTES
) -> DataFrame:
    """Find each symbol's top ``peers`` by correlation, over the minutes where both have a return.

    A pair needs ``min_shared`` overlapping minutes, non-zero variance on both sides and a positive
    correlation. Ties after rounding to ``RANKING_DECIMALS`` are broken by peer name.
    """
    num_symbols = candles.select(approx_count_distinct("symbol")).first()[0]
    min_blocks_for_parallelism = math.isqrt(
        2 * get_shuffle_partitions(candles.sparkSession)
    )
    num_blocks = max(math.ceil(num_symbols / BLOCK_SYMBOLS), min_blocks_for_parallelism)
    replicated = with_expressions(
        compute_minute_returns(candles),
        block=f"pmod(hash(symbol), {num_blocks})",
        other=f"explode(sequence(0, {num_blocks - 1}))",
    )
    tiles = with_expressions(
        replicated, tile=f"least(block, other) * {num_blocks}L + greatest(block, other)"
    )
    schema = "symbol string, peer string, shared_minutes bigint, correlation double, rank double"
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "day")
    candidates = tiles.mapInPandas(_make_block_correlator(peers, min_shared), schema)
    peer_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("rank"), "peer")
    )
    replicated = candidates.withColumn("place", peer_rank).where(col("place") <= peers)
    return replicated.select("symbol", "place", "peer", "shared_minutes", "correlation")


def _make_block_correlator(peers: int, min_shared: int) -> Callable:
    """Build the ``mapInPandas`` function as a closure, so executors do not need this library."""

    def accumulate_moments(rows: Iterable) -> tuple[list[tuple[str, int]], np.ndarray]:
        """Accumulate count, sum, sum of squares and cross products over each pair's overlap."""
        symbol_index: dict[tuple[str, int], int] = {}
        sums = np.zeros((4, 0, 0))
        for _, group in groupby(rows, attrgetter("day")):
            day_rows = [
                (
                    symbol_index.setdefault((row.symbol, row.block), len(symbol_index)),
                    row,
                )
                for row in group
            ]
            present, returns = np.zeros((2, len(symbol_index), DAY // MINUTE))
            for i, row in day_rows:
                present[i, row.minutes], returns[i, row.minutes] = 1, row.returns
            padding = (0, len(symbol_index) - sums.shape[1])
            sums = np.pad(sums, [(0, 0), padding, padding])
            sums[:3] += np.stack([present, returns, returns**2]) @ present.T
            sums[3] += returns @ returns.T
        return list(symbol_index), sums

    def select_top_peers(
        symbol_blocks: list, sums: np.ndarray, is_diagonal: bool
    ) -> Iterator[tuple]:
        (symbols, blocks), overlap = zip(*symbol_blocks), sums[0]
        # Symbols in the same block are compared only in that block's diagonal tile.
        pair_mask = (np.equal.outer(blocks, blocks) == is_diagonal) & ~np.eye(
            len(blocks), dtype=bool
        )
        mean, mean_square, mean_product = sums[1:] / np.maximum(overlap, 1)
        variance = mean_square - mean**2
        # The second term allows for floating-point error in the subtraction above.
        has_variance = variance > MIN_DEVIATION**2 + 1e-13 * mean_square
        valid = pair_mask & (overlap >= min_shared) & has_variance & has_variance.T
        correlation = (mean_product - mean * mean.T) / np.sqrt(
            np.where(valid, variance * variance.T, 1)
        )
        score = correlation.round(RANKING_DECIMALS) * valid
        for i, symbol in enumerate(symbols):
            candidates = np.flatnonzero(score[i] > 0)
            for j in sorted(candidates, key=lambda j: (-score[i, j], symbols[j]))[
                :peers
            ]:
                yield symbol, symbols[j], int(overlap[i, j]), correlation[i, j], score[
                    i, j
                ]

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for (_, is_diagonal), tile_rows in groupby(
            rows, lambda row: (row.tile, row.block == row.other)
        ):
            if top_peers := list(
                select_top_peers(*accumulate_moments(tile_rows), is_diagonal)
            ):
                yield pd.DataFrame(top_peers)

    return correlate_partition
