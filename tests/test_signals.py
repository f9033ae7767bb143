"""Tests for signal rules, output records and reports against hand-calculated results."""

import pytest

from tests.builders import at, candle, table
from tests.comparing import assert_same_rows, run_sql
from wickline.functions.numbers import round_half_even
from wickline.functions.text import format_fixed_point
from wickline.operators.report import with_report
from wickline.operators.signals import signal_history, with_record
from wickline.plans import inputs_sql
from wickline.plans.signals import signals_backfill
from wickline.schemas import CANDLE_ARCHIVE

STEADY = [10] * 10
SURGING_VOLUMES = [10] * 7 + [20] * 3
RISE_REASONS = [
    "SMA crossover bullish",
    "Positive momentum (9.00%)",
    "RSI oversold (0.0)",
]

# Each case is (closes, volumes, expected signal, expected confidence, expected reasons).
FRAMES = {
    "rise": (range(100, 110), STEADY, "BUY", 0.95, RISE_REASONS),
    "surge": (
        range(100, 110),
        SURGING_VOLUMES,
        "BUY",
        0.95,
        [*RISE_REASONS, "Volume confirming uptrend"],
    ),
    "flat": ([0.1] * 10, STEADY, "HOLD", 0.5, ["RSI oversold (0.0)"]),
    "fall": (
        range(109, 99, -1),
        STEADY,
        "SELL",
        0.8,
        ["RSI oversold (0.0)", "SMA crossover bearish", "Negative momentum (-8.26%)"],
    ),
    "aimless": (
        [101, 100, 102, 100, 102, 101, 101, 101, 101, 101],
        SURGING_VOLUMES,
        "HOLD",
        0.5,
        ["No clear trend detected"],
    ),
    "tie": (
        [100, 110, 110, 110, 110, 110, 110, 109, 108, 107],
        SURGING_VOLUMES,
        "HOLD",
        0.5,
        [
            "Positive momentum (7.00%)",
            "Volume confirming uptrend",
            "SMA crossover bearish",
            "RSI overbought (76.9)",
        ],
    ),
    "from zero": ([0] + [100] * 9, SURGING_VOLUMES, "BUY", 0.8, RISE_REASONS[::2]),
    "borderline": (
        [0.2] * 9 + [0.201],
        [6.4] * 7 + [8.4] * 3,
        "BUY",
        0.8,
        RISE_REASONS[::2],
    ),
}


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        candle(0, 10 * index, close, symbol=name, volume=volume)
        for name, (closes, volumes, *_) in FRAMES.items()
        for index, (close, volume) in enumerate(zip(closes, volumes))
    ]
    reports_df = with_report(
        with_record(signal_history(table(spark, rows, CANDLE_ARCHIVE)))
    )
    return {(row.symbol, row.window_start): row for row in reports_df.collect()}


@pytest.mark.parametrize("name", FRAMES)
def test_signal_confidence_and_reasons(reports, name):
    record = reports[name, at(90)]
    assert (record.signal, record.confidence, record.reasons) == FRAMES[name][2:]
    assert record.wait_reason is None and record.processed_at is not None


def test_incomplete_frame_emits_wait_signal(reports):
    record = reports["rise", at(80)]
    assert (record.signal, record.confidence) == ("WAIT", 0.0)
    assert record.wait_reason == "Collecting data (9/10)"
    assert {
        record.reasons,
        record.indicators,
        record.current_price,
        record.processed_at,
    } == {None}
    assert record.lines[1:] == ["   ⏳ WAIT | Confidence: 0%", ""]


def test_indicators_are_rounded_in_output_record(reports):
    assert tuple(reports["tie", at(90)].indicators) == (108.0, 108.4, 7.0, 76.9, 0.7)
    assert tuple(reports["flat", at(90)].indicators) == (0.1, 0.1, 0.0, 0.0, 0.5)


def test_report_layout(reports):
    assert reports["fall", at(90)].lines == [
        "📥 fall | O:100.0000 H:100.0000 L:100.0000 C:100.0000 | Vol:10.00",
        "   🔴 SELL | Confidence: 80%",
        "      → RSI oversold (0.0)",
        "      → SMA crossover bearish",
        "      → Negative momentum (-8.26%)",
        "      📈 RSI:0.0 | Momentum:-8.26% | SMA:101.0000/104.5000",
        "",
    ]
    assert "Momentum:9.0% " in reports["rise", at(90)].lines[-2]
    assert "Momentum:n/a% " in reports["from zero", at(90)].lines[-2]


def test_rounds_half_to_even_and_formats_without_exponent(spark):
    expected = {
        0.125: "0.12",
        0.135: "0.14",
        1.005: "1.00",
        2.675: "2.68",
        0.12500002: "0.13",
    }
    expected |= {
        -0.001: "-0.00",
        -0.015: "-0.02",
        1e-9: "0.00",
        1e20: "100000000000000000000.00",
    }
    expected |= {123456789.125: "123456789.12"}
    values_df = spark.createDataFrame([(value,) for value in expected], "value double")
    formatted_df = values_df.selectExpr(
        "value", format_fixed_point(round_half_even("value", 2), 2)
    )
    assert dict(formatted_df.collect()) == expected


@pytest.mark.parametrize("frame_size", [3, 200])
def test_custom_frame_sizes_match_reference_sql(spark, odd_dir, frame_size):
    signals_sql = inputs_sql.signals_subquery("candles", size=frame_size)
    select_sql = (
        f"WITH {inputs_sql.CANDLES} SELECT symbol, window_start, signal, confidence"
    )
    _, expected = run_sql(odd_dir, f"{select_sql} FROM {signals_sql}")
    assert_same_rows(signals_backfill(spark, odd_dir, frame_size), expected)


def test_rejects_frame_size_below_short_sma_period(spark, odd_dir):
    with pytest.raises(ValueError, match="at least 3"):
        signals_backfill(spark, odd_dir, frame_size=2)
