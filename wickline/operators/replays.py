"""Detection of duplicate trades that the feed redelivers after a reconnect.

A row is a replay if an earlier arrival of the same trade was received within the deduplication
horizon of it, whether or not that arrival was itself a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions import with_expressions
from wickline.functions.times import MICROS_PER_SECOND, MINUTE, to_micros
from wickline.operators.series import (
    build_micro_batch_series,
    with_preceding_aggregates,
)

REPLAY_SECONDS = 10 * MINUTE

DEDUP_KEY = ("symbol", "exchange", "trade_id", "trade_time")

DEDUP_CANDIDATE_SCHEMA = """
    seq bigint, symbol string, exchange string, trade_id bigint, trade_time timestamp_ntz,
    received_us bigint, fingerprint bigint"""


def get_dedup_candidates(feed: DataFrame) -> DataFrame:
    """Select and fingerprint rows with a usable deduplication key. Only ``exchange`` may be null."""
    return feed.dropna(subset=["symbol", "trade_id", "trade_time"]).selectExpr(
        "seq",
        *DEDUP_KEY,
        f"{to_micros('received_at')} AS received_us",
        f"xxhash64({', '.join(DEDUP_KEY)}) AS fingerprint",
    )


def find_duplicate_fingerprints(candidates: DataFrame) -> DataFrame:
    """Return fingerprints that occur more than once. This prefilter rules out most trades."""
    return candidates.groupBy("fingerprint").count().where("count > 1").drop("count")


def replayed(candidates: DataFrame, horizon: int = REPLAY_SECONDS) -> DataFrame:
    """Return the candidates that are replays, without using a self-join.

    Receipt time is bucketed into slots of ``horizon`` seconds, and each row is assigned to two slot
    pairs: its own with the previous slot, and its own with the next. The first pair needs only the
    latest receipt time among earlier arrivals, and the second only the earliest. The result is
    therefore correct even if the receipt clock moves backwards.
    """
    horizon_us = horizon * MICROS_PER_SECOND
    bucketed_df = with_expressions(
        candidates,
        trade=f"struct({', '.join(DEDUP_KEY)})",
        slot=f"received_us - pmod(received_us, {horizon_us})",
    )
    receipt_bounds_df = with_preceding_aggregates(
        with_expressions(
            bucketed_df, pair=f"explode(array(slot, slot + {horizon_us}))"
        ),
        build_micro_batch_series(
            candidates, candidates.count(), ["fingerprint", "trade", "pair"]
        ),
        earliest=("min", "received_us"),
        latest=("max", "received_us"),
    )
    time_gap_sql = "IF(pair = slot, received_us - latest, earliest - received_us)"
    return (
        receipt_bounds_df.where(f"{time_gap_sql} <= {horizon_us}")
        .select(*candidates.columns)
        .distinct()
    )
