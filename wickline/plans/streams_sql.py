"""DuckDB SQL for the expected output of the streaming services after all input is processed."""

from wickline.plans.inputs_sql import (
    BY_WINDOW,
    CANDLE_AGGREGATES,
    CANDLES,
    CLOCKED_TRADES,
    POLLS,
    RECORD_COLUMNS,
    TRADE_MESSAGES,
    TRADES,
    signals_subquery,
)


def _closed_candles(trades: str) -> str:
    return f"""
    SELECT symbol, window_start, window_end, {CANDLE_AGGREGATES} FROM {trades}
    WHERE window_end <= (SELECT max(trade_time) FROM {trades}) - INTERVAL 1 SECOND GROUP BY ALL"""


_FRESH_CANDLES = f"""{POLLS}, newer AS (
    SELECT * FROM delivered WHERE window_start IS NOT NULL
    QUALIFY coalesce(window_start > max(window_start) OVER (
        PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        true))"""

_FRESH_SIGNALS = f"{_FRESH_CANDLES}, signals AS {signals_subquery('newer')}"

AGGREGATE_CANDLES_JOB = f"""
WITH {TRADE_MESSAGES},
trades AS (
    SELECT *, cut_time AS trade_time, time_bucket(INTERVAL 10 SECOND, cut_time) AS window_start,
           window_start + INTERVAL 10 SECOND AS window_end
    FROM messages WHERE symbol IS NOT NULL AND price IS NOT NULL AND cut_time IS NOT NULL)
{_closed_candles('trades')}"""

GENERATE_SIGNALS_JOB = f"""
WITH {POLLS}
SELECT seq, symbol, window_start, {RECORD_COLUMNS} FROM {signals_subquery('delivered', 'seq')}"""

FEED_TO_SIGNALS_JOB = f"""
WITH {TRADES},
readable AS (
    SELECT * FROM trades WHERE trade_time != date_trunc('second', trade_time)
      AND symbol IN (SELECT symbol FROM subscriptions WHERE feed_mode = 'stock')),
candles AS ({_closed_candles('readable')})
SELECT symbol, window_start, close_price, volume, trade_count, signal, confidence
FROM {signals_subquery('candles')}"""

STREAM_CANDLES_RESTART = f"WITH {TRADES} {_closed_candles('trades')}"

STREAM_LATE_DROP = f"""
WITH {CLOCKED_TRADES}, kept AS (SELECT * FROM clocked WHERE NOT late) {_closed_candles('kept')}"""

STREAM_LIVE_CANDLES = f"""
WITH {TRADES}
SELECT symbol, date_trunc('minute', trade_time) AS window_start, {CANDLE_AGGREGATES}
FROM trades GROUP BY 1, 2"""

STREAM_TRADE_DEDUP = """
SELECT seq, symbol, exchange, trade_id, trade_time, price, size FROM feed_trades t
WHERE NOT EXISTS (
    SELECT 1 FROM feed_trades e
    WHERE e.symbol = t.symbol AND e.exchange IS NOT DISTINCT FROM t.exchange
      AND e.trade_id = t.trade_id AND e.trade_time = t.trade_time AND e.seq < t.seq
      AND abs(epoch_us(e.received_at) - epoch_us(t.received_at)) <= 600000000)"""

STREAM_IDLE_SYMBOLS = """
SELECT symbol, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at
FROM feed_trades WHERE symbol IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM feed_trades))
        > received_at + INTERVAL 300 SECOND"""

STREAM_POLL_METRICS = f"""
WITH {POLLS}
SELECT date_trunc('hour', polled_at) AS hour_start, log_partition, count(*) AS polls,
       count(symbol) AS candles,
       count(*) FILTER (poll_error IS NULL AND symbol IS NULL) AS skipped,
       count(*) FILTER (poll_error = 'partition_eof') AS partition_ends,
       count(*) FILTER (poll_error != 'partition_eof') AS transport_errors,
       max(log_offset) AS last_offset
FROM candle_log LEFT JOIN delivered USING (seq) GROUP BY 1, 2"""

STREAM_SIGNALS_RESTART = f"""
WITH {_FRESH_SIGNALS}
SELECT symbol, window_start, seq, close_price, place AS candles_seen, signal, confidence
FROM signals"""

STREAM_SIGNALS_FROM_LATEST = f"""
WITH {POLLS},
later AS (
    SELECT * FROM delivered WHERE seq > (
        SELECT max(seq) FROM candle_log
        WHERE polled_at::DATE = (SELECT min(polled_at)::DATE FROM candle_log)))
SELECT seq, symbol, window_start, least(place, 10)::INT AS frame_size, signal, confidence
FROM {signals_subquery('later', 'seq')}"""

STREAM_SIGNALS_WARM_START = f"""
WITH {CANDLES}, {_FRESH_CANDLES},
history AS (
    SELECT * FROM candles
    UNION ALL BY NAME
    SELECT * FROM newer n WHERE NOT EXISTS (
        SELECT 1 FROM candles c WHERE c.symbol = n.symbol AND c.window_start >= n.window_start))
SELECT symbol, window_start, seq,
       (count(stored_at) OVER (PARTITION BY symbol ORDER BY window_start ROWS 9 PRECEDING))::INT
           AS from_archive,
       signal, confidence
FROM {signals_subquery('history')} QUALIFY stored_at IS NULL"""

STREAM_SIGNAL_ALERTS = f"""
WITH {_FRESH_SIGNALS}
SELECT symbol, window_start, seq, lag(signal) OVER {BY_WINDOW} AS previous_signal, signal,
       confidence, close_price
FROM signals QUALIFY signal IN ('BUY', 'SELL') AND signal != previous_signal"""

STREAM_SIGNAL_BOARD = f"""
WITH {_FRESH_SIGNALS},
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY symbol, signal ORDER BY place) AS run
    FROM signals)
SELECT symbol, window_start, close_price, signal, confidence, count(*) OVER alike AS streak,
       min(window_start) OVER alike AS since_window
FROM runs WINDOW alike AS (PARTITION BY symbol, signal, run)
QUALIFY place = max(place) OVER (PARTITION BY symbol)"""

TRADE_ECHO = f"""
WITH {TRADES}
SELECT seq, concat('Trade: ', symbol, ' $', price, ' x ', size) AS line_text FROM trades
WHERE symbol IN (SELECT symbol FROM subscriptions WHERE feed_mode IN ('stock', 'crypto'))"""
