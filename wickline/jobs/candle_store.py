"""Maintain candle tables through upserts of restated candles or daily incremental trade loads."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import with_expressions
from wickline.operators.candles import (
    to_partial_candles,
    merge_partials,
    filter_valid_trades,
    with_window,
)
from wickline.operators.history import deduplicate_keep_first, deduplicate_keep_last
from wickline.schemas import (
    CANDLE,
    CANDLE_COLUMNS,
    CANDLE_KEY,
    CANDLE_VALUES,
    PARTIAL_CANDLE,
)
from wickline.session import cached
from wickline.settings import CANDLE_SECONDS
from wickline.sources.files import materialize, scratch_folder, write_table
from wickline.sources.stores import PartitionedTable

logger = logging.getLogger(__name__)


class CandleStore:
    """Candle history with one row per symbol and window, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, CANDLE)

    def rebuild(self, archive_df: DataFrame) -> None:
        """Overwrite the table with the first valid record for each archived candle."""
        self.table.replace(deduplicate_keep_first(archive_df).select(*CANDLE_COLUMNS))

    def upsert(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert the latest record for each candle and return its ``outcome``.

        The outcome is 'inserted', 'updated' or 'unchanged'. Only changed partitions are rewritten.
        """
        self.table.recover()
        with cached(
            deduplicate_keep_last(incoming_df).select(*CANDLE_COLUMNS)
        ) as updates_df:
            outcomes_df = materialize(self._compare(updates_df), "outcomes")
        self.table.upsert(
            outcomes_df.where("NOT is_stored").select(*CANDLE_COLUMNS), CANDLE_KEY
        )
        return outcomes_df.select(*CANDLE_KEY, "outcome")

    def _compare(self, updates_df: DataFrame) -> DataFrame:
        stored_df = self.table.read_touched(updates_df).selectExpr(
            *CANDLE_KEY, "struct(*) AS stored"
        )
        values_match = " AND ".join(
            f"{name} <=> stored.{name}" for name in CANDLE_VALUES
        )
        return with_expressions(
            updates_df.join(stored_df, list(CANDLE_KEY), "left"),
            outcome=f"""CASE WHEN stored IS NULL THEN 'inserted'
                             WHEN {values_match} THEN 'unchanged' ELSE 'updated' END""",
            is_stored=f"{values_match} AND window_end <=> stored.window_end",
        ).drop("stored")


class DailyLoader:
    """Incrementally load trades into a candle table, one arrival date at a time.

    A late trade updates an earlier day's candle. The table tracks which days have been loaded and
    does not reload them, so only load completed days.
    """

    def __init__(self, spark: SparkSession, path: str, width: int = CANDLE_SECONDS):
        schema = f"{PARTIAL_CANDLE}, loads bigint, last_load date"
        self.table = PartitionedTable(spark, path, schema)
        self.width = width

    @staticmethod
    def last_finished_day() -> date:
        """Return the latest completed UTC day, on which no more trades can arrive."""
        return datetime.now(timezone.utc).date() - timedelta(days=1)

    def load(self, feed_df: DataFrame, day: date) -> None:
        """Merge the trades received on ``day`` into the table, unless already loaded."""
        self._merge(self._daily_partials(feed_df), day)

    def catch_up(self, feed_df: DataFrame, last_day: date = date.max) -> list[date]:
        """Load the feed's pending days through ``last_day`` in order and return their dates.

        Each day's partial candles are staged first, so the feed is only read once.
        """
        partials_df = self._daily_partials(feed_df)
        loaded_days = [date.fromisoformat(step) for step in self.table.applied_steps()]
        pending_df = partials_df.where(
            (partials_df.last_load <= last_day)
            & ~partials_df.last_load.isin(loaded_days)
        )
        with scratch_folder(feed_df.sparkSession, "daily-loads") as staging_dir:
            staged_df = write_table(pending_df, f"{staging_dir}/candles", "last_load")
            days = sorted(
                day for (day,) in staged_df.select("last_load").distinct().collect()
            )
            for day in days:
                self._merge(staged_df, day)
        return days

    def _daily_partials(self, feed_df: DataFrame) -> DataFrame:
        trades_df = with_window(filter_valid_trades(feed_df), self.width)
        partials_df = to_partial_candles(
            with_expressions(trades_df, last_load="to_date(received_at)"), "last_load"
        )
        return merge_partials(partials_df, apart=["last_load"], loads="1L")

    def _merge(self, partials_df: DataFrame, day: date) -> None:
        merge_fn = partial(
            merge_partials, loads="sum(loads)", last_load="max(last_load)"
        )
        self.table.merge(
            partials_df.where(f"last_load = DATE '{day}'"), merge_fn, step=str(day)
        )
        logger.info("trades received on %s are loaded", day)
