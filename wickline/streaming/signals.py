"""Stage 3: compute a signal for every candle in the candle log.

Each micro-batch is evaluated like historical data: each symbol's candles from the saved state are
prepended to the new ones, and the batch operators are applied. This keeps a single definition of
the rules, avoids Python UDFs, and spreads a single symbol's large backlog across many tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import lag
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import to_micros
from wickline.operators.candle_messages import (
    POLL_ORDER,
    validate_polls,
    get_valid_candles,
    get_rejected_polls,
)
from wickline.operators.history import get_latest_candles
from wickline.operators.indicators import validate_frame_size
from wickline.operators.series import (
    SeriesSpec,
    build_micro_batch_series,
    with_preceding_aggregates,
    apply_sliding_window,
)
from wickline.operators.signals import with_record, with_signal
from wickline.schemas import CANDLE, CANDLE_COLUMNS, REJECTED_CANDLE
from wickline.session import cached
from wickline.settings import FRAME_SIZE
from wickline.sources.logs import MessageLog, validate_start_position
from wickline.sources.stores import AppendTable, BatchStateStore
from wickline.streaming.service import Service

logger = logging.getLogger(__name__)

# Candles restored from state have no log position, so they sort first, by ``candles_seen``.
# ``archived`` is the cumulative count of candles that came from the stored history.
_ORDER_COLUMNS = (*POLL_ORDER, "candles_seen")
_STATE_SCHEMA = f"{CANDLE}, candles_seen bigint, archived int"
_IS_NEW = "seq IS NOT NULL"

# Called with a micro-batch's evaluated candles and its batch ID; must be idempotent.
# If any sink sets ``needs_record``, the candles include their full signal record.
Sink = Callable[[DataFrame, int], None]


class SignalService(Service):
    """Computes each candle's signal from its symbol's latest candles and writes it to the sinks.

    Sinks receive the candle with its ``seq``, all ``with_signal`` columns, ``candles_seen``,
    ``previous_signal`` and ``from_archive``, the number of historical candles in the frame. Polls
    without a valid candle are written to ``quarantine_path``. The service counts polls by outcome,
    and candles as ``judged`` or ``ignored``.

    Args:
        start: starting offset for a new consumer, 'latest' or 'earliest'.
        ignore_stale: keep a candle only if it is newer than all earlier ones. Otherwise candles
            are processed in arrival order and are not deduplicated.
        by_window: sort each micro-batch by window start, since an unkeyed log with multiple
            partitions does not preserve that order.
        history: cleaned candles used to seed the frames on the first start.
        features: extra columns for the sinks, as expressions over the same frames.
    """

    def __init__(
        self,
        candle_log: MessageLog,
        sinks: Sequence[Sink],
        quarantine_path: str,
        state_dir: str,
        *,
        frame_size: int = FRAME_SIZE,
        start: str = "latest",
        ignore_stale: bool = False,
        by_window: bool = False,
        history: DataFrame | None = None,
        features: Mapping[str, str] | None = None,
    ):
        super().__init__(candle_log.spark, state_dir)
        self.candle_log = candle_log
        self.sinks = sinks
        self.frame_size = validate_frame_size(frame_size)
        self.start_position = validate_start_position(start)
        self.ignore_stale = ignore_stale
        self.by_window = by_window
        self.history = history
        self.features = features or {}
        self.quarantine = AppendTable(self.spark, quarantine_path, REJECTED_CANDLE)
        self._frames = BatchStateStore(self.spark, f"{state_dir}/frames", _STATE_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        polls = self.candle_log.stream(self.start_position, self.state_dir)
        validated_polls = validate_polls(polls).selectExpr(
            *POLL_ORDER,
            *CANDLE_COLUMNS,
            "outcome",
            "detail",
            "IF(outcome = 'candle', NULL, msg_value) AS msg_value",
        )
        return {"signals": validated_polls.writeStream.foreachBatch(self.process)}

    def process(self, validated_polls: DataFrame, batch_id: int) -> None:
        """Compute signals for one micro-batch and save each symbol's frame for the next batch."""
        with cached(validated_polls):
            outcome_counts = self._set_aside(validated_polls, batch_id)
            if candle_count := outcome_counts.get("candle", 0):
                signal_count = self._advance(
                    get_valid_candles(validated_polls), candle_count, batch_id
                )
            else:
                signal_count = 0
                self._frames.hand_on(self._carried(batch_id), batch_id)
        self.tally(
            batch_id,
            {
                **outcome_counts,
                "judged": signal_count,
                "ignored": candle_count - signal_count,
            },
        )

    def _advance(self, candles: DataFrame, candle_count: int, batch_id: int) -> int:
        """Evaluate the new candles, update state, write to the sinks and return the signal count."""
        order_by = _ORDER_COLUMNS
        if self.by_window:
            candles = with_expressions(candles, turn=to_micros("window_start"))
            order_by = ("turn", *_ORDER_COLUMNS)
        series = build_micro_batch_series(candles, candle_count, ["symbol"], order_by)
        all_candles = candles.unionByName(
            self._carried(batch_id), allowMissingColumns=True
        )
        with ExitStack() as stack:
            if self.ignore_stale:
                all_candles = _drop_out_of_order_candles(all_candles, series)
                if series.chunk:
                    stack.enter_context(cached(all_candles))
            signals = stack.enter_context(cached(self._judge(all_candles, series)))
            self._frames.hand_on(
                get_latest_candles(signals, self.frame_size, "candles_seen"), batch_id
            )
            new_signals = signals.where(_IS_NEW)
            for sink in self.sinks:
                sink(new_signals, batch_id)
            return new_signals.count() if self.ignore_stale else candle_count

    def _set_aside(self, validated_polls: DataFrame, batch_id: int) -> dict[str, int]:
        """Quarantine rejected polls and return the counts of all polls by outcome."""
        summary = validated_polls.groupBy("outcome").agg(
            *aliased_columns(polls="count(*)", example="min(detail)")
        )
        outcome_counts = {}
        for outcome, poll_count, example in summary.collect():
            outcome_counts[outcome] = poll_count
            if outcome == "transport_error":
                logger.warning(
                    "%d polls failed, for example with: %s", poll_count, example
                )
        if outcome_counts.keys() - {"candle", "partition_end"}:
            self.quarantine.append(get_rejected_polls(validated_polls), batch_id)
        return outcome_counts

    def _carried(self, batch_id: int) -> DataFrame:
        if batch_id > 0 or self.history is None:
            return self._frames.before(batch_id)
        return get_latest_candles(self.history, self.frame_size).selectExpr(
            *CANDLE_COLUMNS, "bigint(slot) AS candles_seen", "slot AS archived"
        )

    def _judge(self, candles: DataFrame, series: SeriesSpec) -> DataFrame:
        def compute_signals(padded: DataFrame, window: WindowSpec) -> DataFrame:
            signals = with_signal(padded, window, self.frame_size, **self.features)
            return signals.withColumn("previous_signal", lag("signal").over(window))

        # Look back one more candle than the frame needs, so the previous signal is also correct.
        signals = with_preceding_aggregates(
            apply_sliding_window(
                candles, series, compute_signals, before=self.frame_size
            ),
            series,
            candles,
            carried=("max", "candles_seen"),
            stored=("max", "archived"),
            earlier=("sum", f"int({_IS_NEW})"),
        )
        with_counts = with_expressions(
            signals,
            candles_seen="coalesce(candles_seen, coalesce(carried, 0) + earlier + 1)",
            archived="coalesce(archived, stored, 0)",
        )
        evicted_count = "candles_seen - frame_length"
        result = with_expressions(
            with_counts, from_archive=f"int(greatest(archived - ({evicted_count}), 0))"
        )
        result = result.drop("carried", "stored", "earlier")
        needs_record = any(getattr(sink, "needs_record", False) for sink in self.sinks)
        return with_record(result) if needs_record else result


def _drop_out_of_order_candles(candles: DataFrame, series: SeriesSpec) -> DataFrame:
    """Keep only candles whose window is later than that of all preceding candles for the symbol."""
    timestamped = candles.where("window_start IS NOT NULL")
    with_running_max = with_preceding_aggregates(
        timestamped, series, newest=("max", "window_start")
    )
    return with_running_max.where("newest IS NULL OR window_start > newest").drop(
        "newest"
    )
