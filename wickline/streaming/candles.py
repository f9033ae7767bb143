"""Stage two: aggregate trades into candles. The services differ in how they handle late data.

* ``CandleService`` and ``FeedCandleService`` close windows using Spark's watermark, which advances
  between micro-batches. A backlog is processed as one batch, so none of its trades are late.
* ``StrictCandleService`` advances the watermark with every trade, so its output is independent
  of micro-batch boundaries.
* ``ChartCandleService`` never closes a window and merges late trades into its table instead.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct, window
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    from_micros,
    seconds,
    to_micros,
)
from wickline.operators.candle_messages import encode_candles
from wickline.operators.candles import (
    to_partial_candles,
    build_candle_aggregates,
    validate_width,
    merge_partials,
    filter_valid_trades,
    with_window,
)
from wickline.operators.lateness import is_late, with_event_clock
from wickline.operators.trade_messages import (
    LOG_ORDER,
    get_accepted_trades,
    validate_trades,
)
from wickline.schemas import (
    CANDLE,
    CANDLE_COLUMNS,
    CANDLE_VALUES,
    CHECKED_TRADE,
    PARTIAL_CANDLE,
)
from wickline.session import cached, setting
from wickline.settings import CANDLE_SECONDS, WATERMARK_SECONDS
from wickline.sources.files import HadoopPath
from wickline.sources.logs import MessageLog
from wickline.sources.stores import AppendTable, BatchStateStore, PartitionedTable
from wickline.sources.tables import stream_files
from wickline.streaming.service import Service

# The optimizer cannot prune columns through foreachBatch, so select the required ones up front.
_AGGREGATION_INPUT_COLUMNS = ("seq", "symbol", "trade_time", "price", "size")

# Spark's watermark starts at the Unix epoch and would drop pre-1970 trades even in the first batch.
# The aggregation therefore shifts event time by +2,000 years, which shows in progress reports.
_EVENT_TIME_OFFSET = 730_485 * DAY

# Sequence numbers reserved per window in the candle log, shared among hash buckets of symbols.
_SEQ_RANGE_PER_WINDOW = 1 << 24
_NUM_BUCKETS = 16

_CHART_PERIOD = 15 * MINUTE


def aggregate_closed_candles(
    trades: DataFrame,
    width: int = CANDLE_SECONDS,
    delay: int = WATERMARK_SECONDS,
    order_by: str = "seq",
    numbered: bool = False,
) -> DataFrame:
    """Aggregate a trade stream, emitting each candle once, ``delay`` seconds after its window ends.

    The delay is in event time. ``numbered`` adds a unique ``seq`` that increases with the window.
    """
    offset_us = _EVENT_TIME_OFFSET // validate_width(width) * width * MICROS_PER_SECOND
    start_us = f"(unix_micros(window.start) - {offset_us})"
    candles = (
        with_expressions(
            trades,
            event_time=f"timestamp_micros({to_micros('trade_time')} + {offset_us})",
        )
        .withWatermark("event_time", f"{delay:d} seconds")
        .groupBy(window("event_time", f"{width:d} seconds"), "symbol")
        .agg(*build_candle_aggregates(order_by))
    )
    if numbered:
        candles = _with_seq(candles, f"{start_us} DIV {width * MICROS_PER_SECOND}")
    return with_expressions(
        candles,
        window_start=from_micros(start_us),
        window_end=from_micros(f"unix_micros(window.end) - {offset_us}"),
    ).select(*CANDLE_COLUMNS, *["seq"] * numbered)


def _with_seq(candles: DataFrame, window_index_sql: str) -> DataFrame:
    """Add ``seq`` by ranking symbols within each window and hash bucket.

    Streaming DataFrames do not support ranking functions, so each bucket's candles are collected
    and sorted instead. This works because a window closes for all symbols at once.
    """
    buckets = candles.groupBy(
        "window", *aliased_columns(lane=f"pmod(hash(symbol), {_NUM_BUCKETS})")
    ).agg(sort_array(collect_list(struct("symbol", *CANDLE_VALUES))).alias("candles"))
    ranked = buckets.selectExpr(
        "window", "lane", "posexplode(candles) AS (rank, candle)"
    )
    seq_sql = (
        f"({window_index_sql}) * {_SEQ_RANGE_PER_WINDOW} + rank * {_NUM_BUCKETS} + lane"
    )
    return ranked.selectExpr("window", "candle.*", f"{seq_sql} AS seq")


class CandleService(Service):
    """Aggregates the trade log into the candle log, starting from the earliest offset.

    The first query parses each message once and writes it under ``checked_path``: typed trades go
    to ``status=accepted``, and invalid messages are quarantined in ``status=rejected`` with a
    reason. The second query aggregates the accepted trades. Metrics count messages as ``accepted``
    or ``rejected``, trades as ``taken`` (read) and then ``folded`` (aggregated) or
    ``dropped_late``, and candles as ``published``.
    """

    fed = ("candles",)

    def __init__(
        self,
        trade_log: MessageLog,
        candle_log: MessageLog,
        checked_path: str,
        state_dir: str,
        width: int = CANDLE_SECONDS,
        delay: int = WATERMARK_SECONDS,
    ):
        super().__init__(trade_log.spark, state_dir)
        self.trade_log = trade_log
        self.candle_log = candle_log
        self.checked_path = checked_path
        self.width = validate_width(width)
        self.delay = delay
        # Maps the latest batch ID to the number of trades left in open windows, when known.
        self._open_after = {-1: 0}

    def writers(self) -> dict[str, DataStreamWriter]:
        validated = validate_trades(self.trade_log.stream("earliest", self.state_dir))
        metrics = aliased_columns(
            accepted="count_if(reason IS NULL)", rejected="count(reason)"
        )
        validation_writer = validated.observe(
            "messages", *metrics
        ).writeStream.partitionBy("status")

        HadoopPath(self.spark, self.checked_path).create_folder()
        trades = get_accepted_trades(
            stream_files(self.spark, self.checked_path, CHECKED_TRADE)
        )
        trades = trades.observe("trades", *aliased_columns(taken="count(*)"))
        candles = aggregate_closed_candles(
            trades, self.width, self.delay, LOG_ORDER, numbered=True
        ).observe(
            "candles",
            *aliased_columns(
                published="count(*)", folded="coalesce(sum(trade_count), 0)"
            ),
        )
        return {
            "validate": validation_writer.format("parquet").option(
                "path", self.checked_path
            ),
            "candles": self.candle_log.writer(encode_candles(candles)),
        }

    def checked(self) -> DataFrame:
        """Read all validation results, for ``get_accepted_trades`` or ``get_rejected_trades``."""
        return self.spark.read.schema(CHECKED_TRADE).parquet(self.checked_path)

    def batch_counts(self, progress: dict) -> Counter[str]:
        """Return batch metrics, counting trades in neither a candle nor an open window as late.

        ``numRowsDroppedByWatermark`` counts partial aggregates, so it only indicates whether any
        trades were dropped.
        """
        counts = super().batch_counts(progress)
        batch_id = progress["batchId"]
        if not progress["stateOperators"]:
            return counts
        open_delta = counts["taken"] - counts["folded"]
        prev_open = self._open_after.get(batch_id - 1)
        if any(
            state["numRowsDroppedByWatermark"] for state in progress["stateOperators"]
        ):
            prev_open = (
                self._open_trades(batch_id - 1) if prev_open is None else prev_open
            )
            self._open_after = {batch_id: self._open_trades(batch_id)}
            counts["dropped_late"] = prev_open + open_delta - self._open_after[batch_id]
        elif prev_open is not None:
            self._open_after = {batch_id: prev_open + open_delta}
        return counts

    def _open_trades(self, batch_id: int) -> int:
        # Spark numbers stateful operators starting at the sink, so the candle aggregation has ID 1.
        reader = self.spark.read.format("statestore").options(
            batchId=batch_id, operatorId=1
        )
        # With checksums enabled, the reader logs a warning for every version without a snapshot.
        with setting(
            self.spark, "spark.sql.streaming.checkpoint.fileChecksum.enabled", "false"
        ):
            windows = reader.load(self.checkpoint("candles"))
            return windows.selectExpr("coalesce(sum(value.count), 0)").first()[0]


class FeedCandleService(Service):
    """Aggregates the trade feed directly into a table of closed candles, bypassing the logs."""

    def __init__(
        self,
        feed: DataFrame,
        output_path: str,
        state_dir: str,
        width: int = CANDLE_SECONDS,
        delay: int = WATERMARK_SECONDS,
    ):
        super().__init__(feed.sparkSession, state_dir)
        self.output_path = output_path
        self._candles = aggregate_closed_candles(
            filter_valid_trades(feed), width, delay
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        writer = self._candles.writeStream.format("parquet").option(
            "path", self.output_path
        )
        return {"candles": writer}

    def candles(self) -> DataFrame:
        """Read all candles closed so far."""
        return self.spark.read.schema(CANDLE).parquet(self.output_path)


class StrictCandleService(Service):
    """Appends closed candles using a watermark that advances with every trade.

    The feed must arrive in ``seq`` order. Trades are counted as ``kept`` or ``dropped_late``.
    """

    def __init__(
        self,
        feed: DataFrame,
        output_path: str,
        state_dir: str,
        width: int = CANDLE_SECONDS,
        delay: int = WATERMARK_SECONDS,
    ):
        super().__init__(feed.sparkSession, state_dir)
        self.feed = feed
        self.width = validate_width(width)
        self.delay = delay
        self.table = AppendTable(self.spark, output_path, CANDLE)
        self._open = BatchStateStore(
            self.spark, f"{state_dir}/open_candles", PARTIAL_CANDLE
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "candles": self.feed.select(
                *_AGGREGATION_INPUT_COLUMNS
            ).writeStream.foreachBatch(self.process)
        }

    def process(self, feed: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the open candles and append those that have closed."""
        # The latest trade is never late and its window is open, so state holds the max event time.
        max_time_sql = to_micros("max(last_time)")
        state = self._open.before(batch_id)
        prev_max_time_us, prev_count = state.selectExpr(
            max_time_sql, "sum(trade_count)"
        ).first()
        trades = with_expressions(
            with_event_clock(feed, self.width, prev_max_time_us),
            late=is_late(self.delay),
        )
        partials = to_partial_candles(trades, "late"), with_expressions(
            state, late="false"
        )
        with cached(merge_partials(*partials, apart=["late"])) as windows:
            max_time_us, on_time_count, late_count = windows.selectExpr(
                max_time_sql,
                "sum(IF(late, 0, trade_count))",
                "sum(IF(late, trade_count, 0))",
            ).first()
            is_closed = (
                f"window_end <= {from_micros(max_time_us)} - {seconds(self.delay)}"
            )
            candles = windows.where("NOT late")
            self.table.append(candles.where(is_closed), batch_id)
            self._open.hand_on(candles.where(f"NOT ({is_closed})"), batch_id)
        new_on_time_count = (on_time_count or 0) - (prev_count or 0)
        self.tally(
            batch_id, {"kept": new_on_time_count, "dropped_late": late_count or 0}
        )


class ChartCandleService(Service):
    """Maintains a candle table, including partial candles, and accepts arbitrarily late trades.

    The table is the only state, so old windows cost nothing until a trade updates them. It is
    partitioned into 15-minute periods, and each micro-batch rewrites only the affected partitions.
    """

    def __init__(
        self, feed: DataFrame, output_path: str, state_dir: str, width: int = MINUTE
    ):
        super().__init__(feed.sparkSession, state_dir)
        self.feed = feed
        self.width = validate_width(width)
        period_sql = (
            f"{to_micros('window_start')} DIV {_CHART_PERIOD * MICROS_PER_SECOND}"
        )
        self.table = PartitionedTable(
            self.spark, output_path, PARTIAL_CANDLE, "period", period_sql
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "candles": self.feed.select(
                *_AGGREGATION_INPUT_COLUMNS
            ).writeStream.foreachBatch(self.process)
        }

    def process(self, feed: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table idempotently."""
        updates = merge_partials(
            to_partial_candles(with_window(filter_valid_trades(feed), self.width))
        )
        self.table.merge(updates, merge_partials, step=batch_id)
