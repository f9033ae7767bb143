"""Store the signal history and recompute it when candles arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when

from wickline.functions import aliased_columns
from wickline.operators.indicators import validate_frame_size
from wickline.operators.series import CANDLE_SERIES, apply_sliding_window
from wickline.operators.signals import signal_history, with_signal
from wickline.schemas import CANDLE_KEY, SIGNAL, SIGNAL_COLUMNS
from wickline.session import cached
from wickline.settings import FRAME_SIZE
from wickline.sources.files import materialize
from wickline.sources.stores import PartitionedTable


class SignalStore:
    """Signal history with one row per cleaned candle, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str, frame_size: int = FRAME_SIZE):
        self.table = PartitionedTable(spark, path, SIGNAL)
        self.frame_size = validate_frame_size(frame_size)

    def rebuild(self, candles_df: DataFrame) -> None:
        """Overwrite the table with signals computed from the given candles."""
        self.table.replace(self._signals(candles_df))

    def repair(
        self, candles_df: DataFrame, changed: DataFrame | None = None
    ) -> DataFrame:
        """Reconcile the table with an updated candle history and return the changed signals.

        A late candle shifts subsequent window frames, so it can affect later signals too. If
        ``changed`` lists the inserted and restated candles, only affected signals are recomputed;
        otherwise all are. Only date partitions with a changed signal are rewritten.
        """
        self.table.recover()
        if changed is None:
            return self._store_changes(self._signals(candles_df), self.table.read())
        surrounding_df = get_surrounding_candles(candles_df, changed, self.frame_size)
        with cached(
            _compute_affected_signals(surrounding_df, self.frame_size)
        ) as affected_df:
            return self._store_changes(
                affected_df, self.table.read_touched(affected_df)
            )

    def _store_changes(self, signals_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        old_signals_df = stored_df.selectExpr(
            *CANDLE_KEY, "signal AS old_signal", "confidence AS old_confidence"
        )
        joined_df = signals_df.join(old_signals_df, list(CANDLE_KEY), "left")
        has_changed = "NOT (signal <=> old_signal AND confidence <=> old_confidence)"
        changes_df = materialize(joined_df.where(has_changed), "signal-changes")
        self.table.upsert(changes_df.select(*SIGNAL_COLUMNS), CANDLE_KEY)
        return changes_df.selectExpr(
            *CANDLE_KEY,
            "old_signal",
            "old_confidence",
            "signal AS new_signal",
            "confidence AS new_confidence",
        )

    def _signals(self, candles_df: DataFrame) -> DataFrame:
        return signal_history(candles_df, self.frame_size).select(*SIGNAL_COLUMNS)


def get_surrounding_candles(
    candles_df: DataFrame, changed: DataFrame, frame_size: int
) -> DataFrame:
    """Return each symbol's candles for changed days and for days within one frame of them.

    Distance is measured in candles, so it may span many days for a thinly traded symbol. The
    changed candles themselves are flagged with ``is_changed``.
    """
    day_keys = CANDLE_SERIES.chunk_keys
    changed_keys_df = (
        changed.select(*CANDLE_KEY).distinct().withColumn("is_changed", lit(True))
    )
    flagged_df = CANDLE_SERIES.cut(
        candles_df.join(changed_keys_df, list(CANDLE_KEY), "left")
    )
    days_df = flagged_df.groupBy(day_keys).agg(
        *aliased_columns(size="count(*)", hit="max(is_changed)")
    )
    asc_window = CANDLE_SERIES.chunk_order
    desc_window = Window.partitionBy("symbol").orderBy(desc(CANDLE_SERIES.chunk))
    days_df = days_df.withColumn("last", F.sum("size").over(asc_window))
    first_pos = col("last") - col("size") + 1
    last_pos = col("last")
    has_change = col("hit")
    distance = least(
        first_pos - F.max(when(has_change, last_pos)).over(asc_window),
        F.min(when(has_change, first_pos)).over(desc_window) - last_pos,
    )
    nearby_days_df = days_df.withColumn("distance", distance).where(
        col("distance") < frame_size
    )
    return flagged_df.join(nearby_days_df, day_keys, "left_semi")


def _compute_affected_signals(surrounding_df: DataFrame, frame_size: int) -> DataFrame:
    """Compute signals for candles whose window frame contains a changed candle."""

    def compute_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_affected = F.max("is_changed").over(window.rowsBetween(1 - frame_size, 0))
        return with_signal(df.withColumn("reached", is_affected), window, frame_size)

    signals_df = apply_sliding_window(
        surrounding_df, CANDLE_SERIES, compute_signals, before=frame_size - 1
    )
    return signals_df.where("reached").select(*SIGNAL_COLUMNS)
