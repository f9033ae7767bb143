"""DuckDB reference SQL for the trade feed queries."""

from wickline.plans.inputs_sql import CANDLE_AGGREGATES, CLOCKED_TRADES, TRADES

CANDLES_10S = f"""
WITH {TRADES}
SELECT symbol, window_start, window_end, {CANDLE_AGGREGATES} FROM trades GROUP BY ALL"""

CANDLES_EVENT_ORDER = f"""
WITH {TRADES}
SELECT symbol, window_start,
       first(price ORDER BY date_trunc('millisecond', trade_time), seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY date_trunc('millisecond', trade_time), seq) AS close_price,
       sum(size) AS volume, count(*) AS trade_count,
       open_price != first(price ORDER BY seq) AS open_differs,
       close_price != last(price ORDER BY seq) AS close_differs
FROM trades GROUP BY symbol, window_start"""

TRADE_COUNT_CANDLES = f"""
WITH {TRADES}
SELECT symbol, candle_no, min(trade_time) AS first_time, max(trade_time) AS last_time,
       {CANDLE_AGGREGATES}
FROM (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY seq) + 99) // 100 AS candle_no
      FROM trades)
GROUP BY ALL"""

DAILY_SYMBOL_SUMMARY = f"""
WITH {TRADES}
SELECT *, 100 * (close_price - lag(close_price) OVER days) / nullif(lag(close_price) OVER days, 0)
          AS change_pct
FROM (SELECT symbol, trade_time::DATE AS trade_date, {CANDLE_AGGREGATES},
             sum(price * size) / nullif(sum(size), 0) AS vwap
      FROM trades GROUP BY ALL)
WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)"""

EXCHANGE_VOLUME_SHARE = f"""
WITH {TRADES}
SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY symbol, hour_start), 0) AS volume_share
FROM (SELECT symbol, date_trunc('hour', trade_time) AS hour_start, exchange,
             count(*) AS trade_count, sum(size) AS volume
      FROM trades GROUP BY ALL)"""

CANDLE_INCREMENTAL_LOAD = f"""
WITH {TRADES}
SELECT symbol, window_start, {CANDLE_AGGREGATES}, count(DISTINCT received_at::DATE) AS loads,
       max(received_at::DATE) AS last_load
FROM trades GROUP BY ALL"""

LATE_TRADE_AUDIT = f"""
WITH {CLOCKED_TRADES}
SELECT seq, symbol, trade_time, window_end, clock - INTERVAL 1 SECOND AS watermark_time,
       epoch_us(watermark_time) - epoch_us(window_end) AS missed_by_us
FROM clocked WHERE late"""

LATE_CANDLE_CORRECTIONS = f"""
WITH {CLOCKED_TRADES}
SELECT symbol, window_start, count(*) FILTER (late) AS late_trades, {CANDLE_AGGREGATES},
       last(price ORDER BY seq) FILTER (NOT late) AS live_close,
       sum(size) FILTER (NOT late) AS live_volume
FROM clocked GROUP BY symbol, window_start HAVING late_trades > 0"""

WATERMARK_DELAY_SWEEP = f"WITH {CLOCKED_TRADES} " + " UNION ALL ".join(
    f"""SELECT {delay} AS delay_seconds, count(*) AS trades,
               count(*) FILTER (lost) AS late_trades,
               count(DISTINCT (symbol, window_start)) FILTER (lost) AS harmed_candles
        FROM (SELECT *, clock >= window_end + INTERVAL {delay} SECOND AS lost FROM clocked)"""
    for delay in (0, 1, 2, 5, 10, 30, 60, 300)
)

SUBSCRIPTION_COVERAGE = """
WITH listed AS (
    SELECT symbol, list(feed_mode) AS modes FROM subscriptions
    WHERE symbol IS NOT NULL AND feed_mode IN ('stock', 'crypto') GROUP BY symbol),
traded AS (
    SELECT symbol, count(*) AS seen, max(received_at) AS last_received FROM feed_trades
    WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, coalesce(list_contains(modes, 'stock'), false) AS in_stock,
       coalesce(list_contains(modes, 'crypto'), false) AS in_crypto,
       coalesce(seen, 0) AS feed_rows, last_received,
       CASE WHEN modes IS NULL THEN 'unsubscribed' WHEN seen IS NULL THEN 'silent'
            ELSE 'active' END AS coverage
FROM listed FULL JOIN traded USING (symbol)"""

PRICE_OUTLIER_CLIPPING = f"""
WITH RECURSIVE {TRADES},
passes AS (
    SELECT seq, symbol, trade_time, price, 0 AS removed_in, false AS removed, true AS unsettled
    FROM trades
    UNION ALL
    SELECT *, bool_or(removed) OVER (PARTITION BY symbol, time_bucket('5 minutes', trade_time))
    FROM (SELECT seq, symbol, trade_time, price, removed_in + 1,
                 abs(price - avg(price) OVER peers)
                     > 3 * stddev_pop(price) OVER peers + 0.005 * abs(avg(price) OVER peers)
                     AS removed
          FROM passes WHERE unsettled AND NOT removed
          WINDOW peers AS (PARTITION BY symbol, time_bucket('5 minutes', trade_time))))
SELECT seq, symbol, trade_time, price, removed_in FROM passes WHERE removed"""
