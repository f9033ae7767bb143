"""Data quality checks between pipeline stages: deliveries, payload fields and landed candles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.numbers import all_finite
from wickline.functions.payloads import is_object, object_shape, shape_fields
from wickline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    truncate_time,
    micros_between,
    parse_cut_time,
    parse_iso_time,
    period_start,
    to_micros,
)
from wickline.operators.series import build_arrival_series, with_preceding_aggregates
from wickline.operators.trade_messages import LOG_ORDER
from wickline.schemas import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    CANDLE_VALUES,
    LOG_POSITION,
    OHLCV,
)
from wickline.settings import CANDLE_SECONDS
from wickline.sources.files import materialize

_IS_COMPLETE = " AND ".join(
    [*(f"{name} IS NOT NULL" for name in CANDLE_COLUMNS), all_finite(*OHLCV)]
)


def summarize_hourly_deliveries(reports: DataFrame) -> DataFrame:
    """Count delivered and failed sends per topic, partition and hour, with the most common error."""
    hour = period_start("reported_at", HOUR).alias("hour_start")
    counts_by_error = (
        reports.distinct()
        .groupBy("topic", "log_partition", hour, "error_text")
        .agg(*aliased_columns(reports="count(*)"))
    )
    return counts_by_error.groupBy("topic", "log_partition", "hour_start").agg(
        *aliased_columns(
            delivered="sum(IF(error_text IS NULL, reports, 0))",
            failed="sum(IF(error_text IS NULL, 0, reports))",
            top_error="min(IF(error_text IS NULL, NULL, struct(-reports, error_text))).error_text",
        )
    )


def find_unmatched_deliveries(reports: DataFrame, log: DataFrame) -> DataFrame:
    """Return log positions that were only acknowledged ('lost') or only logged ('unconfirmed')."""
    position_columns = ["topic", *LOG_POSITION]
    acknowledged = (
        reports.where("error_text IS NULL")
        .dropna(subset=position_columns)
        .selectExpr(
            *position_columns, "msg_key", "reported_at AS seen_at", "false AS logged"
        )
    )
    logged = log.selectExpr(
        *position_columns, "msg_key", "log_time AS seen_at", "true AS logged"
    )
    finding = "CASE WHEN every(logged) THEN 'unconfirmed' WHEN NOT any(logged) THEN 'lost' END"
    return (
        acknowledged.unionByName(logged)
        .groupBy(*position_columns)
        .agg(
            *aliased_columns(
                finding=finding, msg_key="min(msg_key)", seen_at="min(seen_at)"
            )
        )
        .where("finding IS NOT NULL")
    )


def classify_deliveries(reports: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Label each delivery report 'failed', 'lost' or 'delivered', using the unmatched positions."""
    lost = unmatched.where("finding = 'lost'").select("topic", *LOG_POSITION, "finding")
    finding = (
        "IF(error_text IS NULL, coalesce(finding, 'delivered'), 'failed') AS finding"
    )
    return reports.join(lost, ["topic", *LOG_POSITION], "left").selectExpr(
        "seq", "msg_key", "topic", *LOG_POSITION, "error_text", finding
    )


def profile_json_fields(**logs: DataFrame) -> DataFrame:
    """Count the JSON objects containing each top-level field, by log name and JSON type."""
    messages = reduce(
        DataFrame.unionByName,
        (
            log.select(lit(name).alias("log_name"), "msg_value")
            for name, log in logs.items()
        ),
    )
    # Nearly all messages share a few shapes, so aggregate by shape before exploding the fields.
    shape_counts = (
        with_expressions(
            messages.where(is_object("msg_value")), shape=object_shape("msg_value")
        )
        .groupBy("log_name", "shape")
        .agg(*aliased_columns(messages="count(*)"))
    )
    field_counts = (
        shape_counts.selectExpr(
            "log_name", "messages", f"inline({shape_fields('shape')})"
        )
        .groupBy("log_name", "field_name", "json_type")
        .agg(*aliased_columns(messages="sum(messages)"))
    )
    log_totals = shape_counts.groupBy("log_name").agg(
        *aliased_columns(log_messages="sum(messages)")
    )
    with_totals = field_counts.join(broadcast(log_totals), "log_name")
    return with_expressions(with_totals, message_share="messages / log_messages").drop(
        "log_messages"
    )


def find_misparsed_time_candles(
    trades: DataFrame, width: int = CANDLE_SECONDS
) -> DataFrame:
    """Find candles that gain or lose trades because the live job truncates timestamp strings.

    Each row has the live and true aggregates and a ``finding``: 'missing' if the live job has no
    such candle, 'phantom' if only the live job has it, else 'distorted'. ``trades`` are decoded
    messages, and none is treated as late.
    """
    width_us = str(width * MICROS_PER_SECOND)
    parsed = with_expressions(
        trades.where("symbol IS NOT NULL AND price IS NOT NULL"),
        cut_time=parse_cut_time("time_text"),
        iso_time=parse_iso_time("time_text"),
    )
    windowed = with_expressions(
        parsed,
        live_start=truncate_time("cut_time", width_us),
        true_start=truncate_time("iso_time", width_us),
    )
    exploded = with_expressions(
        windowed, window_start="explode(array_distinct(array(live_start, true_start)))"
    )
    aggregates = {}
    for variant in ("live", "true"):
        window_filter = f"FILTER (WHERE {variant}_start = window_start)"
        aggregates[f"{variant}_trades"] = f"count(*) {window_filter}"
        aggregates[f"{variant}_close"] = f"max_by(price, {LOG_ORDER}) {window_filter}"
        aggregates[f"{variant}_volume"] = f"sum(size) {window_filter}"
    finding = (
        "IF(live_trades = 0, 'missing', IF(true_trades = 0, 'phantom', 'distorted'))"
    )
    return (
        exploded.where("window_start IS NOT NULL")
        .groupBy(*CANDLE_KEY)
        .agg(*aliased_columns(agrees="every(live_start <=> true_start)", **aggregates))
        .where("NOT agrees")
        .select(*CANDLE_KEY, *aliased_columns(finding=finding), *aggregates)
    )


def find_candle_violations(
    archive: DataFrame, width: int = CANDLE_SECONDS
) -> DataFrame:
    """Return one row per landed candle and violation; 'incomplete' candles skip other checks."""
    series = build_arrival_series(archive, ["symbol"])
    complete = series.cut(archive.where(_IS_COMPLETE).select("seq", *CANDLE_COLUMNS))
    arrivals = with_preceding_aggregates(
        complete.distinct(), series, complete, newest=("max", "window_start")
    )
    # Only the few candles that do not advance the latest window can be duplicates or out of order.
    candidates = materialize(arrivals.where("newest >= window_start"), "candles-behind")
    check_results = (
        _find_row_violations(archive, width),
        _find_duplicate_violations(candidates, complete, series.chunk),
        with_expressions(
            candidates.where("newest > window_start"), fault="'out_of_order'"
        ),
    )
    violations = (df.select("seq", "fault", *CANDLE_KEY) for df in check_results)
    return reduce(DataFrame.unionByName, violations).distinct()


def _find_row_violations(candles: DataFrame, width: int) -> DataFrame:
    width_us = width * MICROS_PER_SECOND
    checks = {
        "price_order": """low_price > least(open_price, close_price)
                          OR high_price < greatest(open_price, close_price)""",
        "not_positive": f"least({', '.join(CANDLE_VALUES)}) <= 0",
        "bad_window": f"""{to_micros('window_start')} % {width_us} != 0
                          OR {micros_between('window_start', 'window_end')} != {width_us}""",
    }
    check_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    violations = f"IF({_IS_COMPLETE}, array({check_exprs}), array('incomplete'))"
    return with_expressions(candles, fault=f"explode({violations})").where(
        "fault IS NOT NULL"
    )


def _find_duplicate_violations(
    candidates: DataFrame, candles: DataFrame, chunk_column: str
) -> DataFrame:
    """Flag candidates that repeat an earlier candle key, joining by chunk to limit skew."""
    join_keys = [*CANDLE_KEY, chunk_column]
    first_values = ", ".join(f"min_by({name}, seq) AS {name}" for name in CANDLE_VALUES)
    aggregates = aliased_columns(first_seq="min(seq)", first=f"struct({first_values})")
    first_arrivals = candles.groupBy(*CANDLE_KEY).agg(*aggregates)
    first_arrivals_by_chunk = (
        candidates.select(*join_keys).distinct().join(first_arrivals, list(CANDLE_KEY))
    )
    duplicates = candidates.join(first_arrivals_by_chunk, join_keys).where(
        "seq > first_seq"
    )
    matches_first = f"struct({', '.join(CANDLE_VALUES)}) = first"
    return with_expressions(
        duplicates, fault=f"IF({matches_first}, 'redelivered', 'restated')"
    )
