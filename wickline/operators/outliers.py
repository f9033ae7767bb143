"""Outlier trade (bad print) detection by iterative sigma clipping of each symbol's prices."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import MINUTE, period_start
from wickline.operators.candles import filter_valid_trades
from wickline.operators.series import build_arrival_series
from wickline.sources.files import materialize, scratch_folder, write_table

_GROUP_KEYS = ("symbol", "period")
_TRADE_COLUMNS = ("seq", "symbol", "trade_time", "price")


def find_outlier_trades(
    feed: DataFrame,
    period: int = 5 * MINUTE,
    num_stddevs: float = 3.0,
    rel_tolerance: float = 0.005,
) -> DataFrame:
    """Return trades with outlier prices, and the iteration that removed each.

    Trades are grouped by symbol and ``period``. An outlier differs from its group's mean by more
    than ``num_stddevs`` standard deviations plus ``rel_tolerance`` times the absolute mean. Large
    outliers mask smaller ones, so clipping repeats until an iteration removes nothing. A group
    with no outliers has converged and is skipped in later iterations.
    """
    series = build_arrival_series(feed)
    trades = filter_valid_trades(feed).select(
        *_TRADE_COLUMNS, period_start("trade_time", period).alias("period")
    )
    remaining_df = series.cut(trades)
    with scratch_folder(feed.sparkSession, "clipping") as folder:
        for iteration in count(1):
            flagged_df = _flag_unconverged_groups(
                remaining_df, series.chunk, num_stddevs, rel_tolerance
            )
            flagged_df = write_table(flagged_df, f"{folder}/removed_in={iteration}")
            if flagged_df.isEmpty():
                break
            remaining_df = flagged_df.where("NOT is_outlier").drop("is_outlier")
        outliers = feed.sparkSession.read.parquet(folder).where("is_outlier")
        return materialize(
            outliers.selectExpr(*_TRADE_COLUMNS, "int(removed_in) AS removed_in"),
            "clipped",
        )


def _flag_unconverged_groups(
    trades: DataFrame, chunk_column: str, num_stddevs: float, rel_tolerance: float
) -> DataFrame:
    """Return all trades in groups that contain an outlier, with an ``is_outlier`` flag.

    Mean and variance are computed per chunk and then pooled. The thresholds are also joined back
    by chunk, so a large group is never processed by a single task.
    """
    chunk_keys = [*_GROUP_KEYS, chunk_column]
    group_window = Window.partitionBy(*_GROUP_KEYS)
    chunk_stats_df = trades.groupBy(*chunk_keys).agg(
        *aliased_columns(
            trades="count(*)",
            part_mean="avg(price)",
            part_variance="var_pop(price)",
            lowest="min(price)",
            highest="max(price)",
        )
    )

    def compute_weighted_mean(value_sql: str):
        return expr(f"sum(trades * ({value_sql}))").over(group_window) / F.sum(
            "trades"
        ).over(group_window)

    thresholds_df = chunk_stats_df.withColumn(
        "mean", compute_weighted_mean("part_mean")
    ).withColumns(
        {
            "variance": compute_weighted_mean(
                "part_variance + pow(part_mean - mean, 2)"
            ),
            "farthest": expr("max(greatest(highest - mean, mean - lowest))").over(
                group_window
            ),
        }
    )
    thresholds_df = with_expressions(
        thresholds_df,
        allowed=f"{num_stddevs}D * sqrt(variance) + {rel_tolerance}D * abs(mean)",
    )
    unconverged_df = thresholds_df.where("farthest > allowed").select(
        *chunk_keys, "mean", "allowed"
    )
    flagged_df = with_expressions(
        trades.join(unconverged_df, chunk_keys),
        is_outlier="abs(price - mean) > allowed",
    )
    return flagged_df.select(*trades.columns, "is_outlier")
