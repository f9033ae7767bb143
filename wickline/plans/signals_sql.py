"""DuckDB SQL equivalents of the signal generation and evaluation queries."""

from wickline.plans.history_sql import CANDLE_ROLLUP
from wickline.plans.inputs_sql import (
    BY_WINDOW,
    CANDLE_AGGREGATES,
    CANDLES,
    POLLS,
    RECORD_COLUMNS,
    SIGNALS,
    TRADE_MESSAGES,
    TRADES,
    exceeds,
    rounded,
    signals_subquery,
)

SIGNALS_BACKFILL = (
    f"WITH {SIGNALS} SELECT symbol, window_start, signal, confidence FROM signals"
)

SIGNAL_SCORES = f"""
WITH {SIGNALS}
SELECT symbol, window_start, sma_bullish, momentum_up, rsi_oversold, volume_up, sma_bearish,
       momentum_down, rsi_overbought, volume_down, bullish_points, bearish_points
FROM frames"""

SIGNAL_RECORDS = (
    f"WITH {SIGNALS} SELECT symbol, window_start, {RECORD_COLUMNS} FROM signals"
)

SIGNAL_REPORT = rf"""
WITH {CANDLES},
reports AS (
    SELECT symbol, window_start,
        [printf('📥 %s | O:%.4f H:%.4f L:%.4f C:%.4f | Vol:%.2f', symbol,
                {rounded('open_price', 4)}, {rounded('high_price', 4)}, {rounded('low_price', 4)},
                {rounded('close_price', 4)}, {rounded('volume', 2)}),
         printf('   %s %s | Confidence: %.0f%%',
                CASE signal WHEN 'BUY' THEN '🟢' WHEN 'SELL' THEN '🔴' WHEN 'HOLD' THEN '🟡'
                            ELSE '⏳' END, signal, 100 * confidence)]
        || CASE WHEN signal = 'WAIT' THEN [] ELSE
            list_transform(string_split(reasons, '; '), lambda reason: '      → ' || reason)
            || [printf('      📈 RSI:%.1f | Momentum:%s%% | SMA:%.4f/%.4f', rsi,
                       coalesce(regexp_replace(printf('%.2f', momentum), '(\.\d)0$', '\1'), 'n/a'),
                       sma_short, sma_long)] END
        || [''] AS lines
    FROM candles JOIN ({SIGNAL_RECORDS}) USING (symbol, window_start))
SELECT symbol, window_start, generate_subscripts(lines, 1)::INT AS line_no,
       unnest(lines) AS line_text
FROM reports"""

TRADE_LOG_BACKFILL_JOB = f"""
WITH {TRADE_MESSAGES},
candles AS (
    SELECT symbol, time_bucket(INTERVAL 10 SECOND, iso_time) AS window_start, {CANDLE_AGGREGATES}
    FROM messages WHERE symbol IS NOT NULL AND price IS NOT NULL AND iso_time IS NOT NULL
    GROUP BY ALL),
signals AS {signals_subquery('(SELECT * FROM candles WHERE volume IS NOT NULL)')}
SELECT candles.*, signal, confidence FROM candles LEFT JOIN signals USING (symbol, window_start)"""

SIGNAL_LATE_REPAIR = f"""
WITH {SIGNALS},
timely AS (SELECT * FROM candles WHERE stored_at <= window_start + INTERVAL 1 HOUR),
earlier AS {signals_subquery('timely')}
SELECT symbol, window_start, earlier.signal AS old_signal, earlier.confidence AS old_confidence,
       signals.signal AS new_signal, signals.confidence AS new_confidence
FROM signals LEFT JOIN earlier USING (symbol, window_start)
WHERE old_signal IS NULL OR old_signal != new_signal OR old_confidence != new_confidence"""

MARKET_BREADTH = f"""
WITH {SIGNALS},
standing AS (
    SELECT symbol, date_trunc('minute', window_start) AS minute_start,
           last(signal ORDER BY window_start) AS signal
    FROM signals GROUP BY 1, 2)
SELECT feed_mode, minute_start, count(*) FILTER (signal = 'BUY') AS buys,
       count(*) FILTER (signal = 'SELL') AS sells, count(*) FILTER (signal = 'HOLD') AS holds,
       count(*) FILTER (signal = 'WAIT') AS waits,
       (buys - sells) / nullif(buys + sells + holds, 0) AS breadth
FROM standing JOIN (SELECT DISTINCT * FROM subscriptions) USING (symbol)
WHERE feed_mode IN ('stock', 'crypto') GROUP BY feed_mode, minute_start"""

SIGNAL_TRANSITIONS = f"""
WITH {SIGNALS}
SELECT symbol, from_signal, to_signal, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, from_signal) AS transition_share
FROM (SELECT symbol, signal AS from_signal, lead(signal) OVER {BY_WINDOW} AS to_signal FROM signals)
WHERE to_signal IS NOT NULL GROUP BY symbol, from_signal, to_signal"""

SIGNAL_ORDER_SENSITIVITY = f"""
WITH {POLLS},
firsts AS (
    SELECT * FROM delivered WHERE window_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY seq) = 1),
live AS {signals_subquery('delivered', 'seq')}, tidy AS {signals_subquery('firsts')}
SELECT live.symbol, live.window_start, seq, live.signal AS live_signal,
       live.confidence AS live_confidence, tidy.signal AS ordered_signal,
       tidy.confidence AS ordered_confidence
FROM live JOIN tidy USING (seq)
WHERE live.signal != tidy.signal OR live.confidence != tidy.confidence"""

MULTI_WIDTH_SIGNALS = f"""
WITH {SIGNALS},
wide AS (SELECT * FROM ({CANDLE_ROLLUP}) WHERE width_seconds = 60),
slow AS {signals_subquery('wide', 'period_start')}
SELECT s.symbol, s.window_start, s.signal, slow.period_start AS minute_start,
       slow.signal AS minute_signal, coalesce(s.signal = slow.signal, false) AS confirmed
FROM signals s ASOF LEFT JOIN slow
  ON s.symbol = slow.symbol AND s.window_start - INTERVAL 50 SECOND >= slow.period_start
WHERE s.signal IN ('BUY', 'SELL')"""

SIGNAL_FORWARD_RETURNS = f"""
WITH {SIGNALS}
SELECT s.signal, round(100 * s.confidence)::INT AS confidence_pct, horizon, count(*) AS pairs,
       count(*) FILTER (later.close_price > s.close_price) AS rises,
       count(*) FILTER (later.close_price < s.close_price) AS falls,
       avg(100 * (later.close_price - s.close_price) / s.close_price) AS mean_return
FROM (SELECT *, unnest([1, 6, 30]) AS horizon FROM frames) s
JOIN frames later ON later.symbol = s.symbol AND later.place = s.place + horizon
WHERE s.close_price > 0 AND later.close_price > 0 GROUP BY ALL"""

RULE_HIT_RATES = f"""
WITH {SIGNALS},
firings AS (
    SELECT symbol, rule_name, sign(next_close - close_price) * CASE
        WHEN rule_name IN ('sma_bullish', 'momentum_up', 'rsi_oversold', 'volume_up') THEN 1
        ELSE -1 END AS outcome
    FROM frames UNPIVOT (holds FOR rule_name IN (
        sma_bullish, momentum_up, rsi_oversold, volume_up,
        sma_bearish, momentum_down, rsi_overbought, volume_down))
    WHERE holds AND next_close IS NOT NULL)
SELECT symbol, rule_name, count(*) AS fired, count(*) FILTER (outcome > 0) AS hits,
       count(*) FILTER (outcome < 0) AS misses, hits / nullif(hits + misses, 0) AS hit_rate
FROM firings GROUP BY symbol, rule_name"""

SIGNAL_ROUND_TRIPS = f"""
WITH {SIGNALS},
turns AS (
    SELECT * FROM signals WHERE signal IN ('BUY', 'SELL')
    QUALIFY signal != lag(signal, 1, 'SELL') OVER {BY_WINDOW})
SELECT symbol, window_start AS entry_window, close_price AS entry_price,
       lead(window_start) OVER legs AS exit_window, lead(close_price) OVER legs AS exit_price,
       lead(place) OVER legs - place AS candles_held,
       100 * (exit_price - entry_price) / nullif(entry_price, 0) AS return_pct
FROM turns WINDOW legs AS {BY_WINDOW} QUALIFY signal = 'BUY'"""

SIGNAL_BACKTEST = f"""
WITH curve AS (
    SELECT *, product(exit_price / entry_price) OVER (PARTITION BY symbol ORDER BY entry_window)
              AS equity
    FROM ({SIGNAL_ROUND_TRIPS}) WHERE entry_price > 0 AND exit_price > 0)
SELECT symbol, count(*) AS trips, count(*) FILTER (return_pct > 0) AS wins,
       count(*) FILTER (return_pct < 0) AS losses, sum(candles_held)::BIGINT AS candles_held,
       100 * (last(equity ORDER BY entry_window) - 1) AS total_return_pct,
       100 * max(1 - equity / greatest(peak, 1)) AS max_drawdown_pct
FROM (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY entry_window) AS peak FROM curve)
GROUP BY symbol"""

STALE_FRAME_SIGNALS = f"""
WITH {SIGNALS}
SELECT symbol, window_start, signal, confidence,
       epoch(window_start - lag(window_start, 9) OVER {BY_WINDOW}) AS frame_seconds,
       max(pause) OVER (PARTITION BY symbol ORDER BY window_start ROWS 8 PRECEDING) AS pause_seconds
FROM (SELECT *, epoch(window_start - lag(window_start) OVER {BY_WINDOW}) AS pause FROM signals)
QUALIFY signal IN ('BUY', 'SELL') AND pause_seconds > 300"""

WINDOW_SIZE_SWEEP = f"WITH {CANDLES} " + " UNION ALL ".join(
    f"""SELECT {size} AS window_size, symbol, signal, count(*) AS candles,
               count(*) FILTER (next_close > close_price) AS next_rises,
               count(*) FILTER (next_close < close_price) AS next_falls
        FROM {signals_subquery('candles', size=size)} GROUP BY symbol, signal"""
    for size in (5, 10, 20, 50)
)

SIGNAL_NEXT_TRADE = f"""
WITH {TRADES},
candles AS (SELECT symbol, window_start, {CANDLE_AGGREGATES} FROM trades GROUP BY ALL),
signals AS {signals_subquery('candles')}
SELECT s.symbol, s.window_start, signal, close_price, t.seq AS next_seq, t.trade_time AS next_time,
       t.price AS next_price, 100 * (t.price - close_price) / nullif(close_price, 0) AS move_pct
FROM signals s LEFT JOIN trades t ON t.symbol = s.symbol AND t.trade_time
    BETWEEN s.window_start + INTERVAL 11 SECOND AND s.window_start + INTERVAL 71 SECOND
WHERE signal IN ('BUY', 'SELL')
QUALIFY row_number() OVER (PARTITION BY s.symbol, s.window_start
                           ORDER BY t.trade_time, t.seq) = 1"""

THRESHOLD_TUNING_JOB = f"""
WITH {SIGNALS},
examples AS (
    SELECT *, (lead(window_start) OVER {BY_WINDOW})::DATE AS trade_date
    FROM frames QUALIFY trade_date IS NOT NULL),
tried AS (
    SELECT *, {exceeds('volume_short', 'surge_factor * volume_long')} AS surging,
           sma_bullish::INT + {exceeds('momentum', 'momentum_limit')}::INT
               + {exceeds('rsi_limit', 'rsi')}::INT
               + coalesce(surging AND momentum > 0, false)::INT AS ups,
           sma_bearish::INT + {exceeds('-momentum_limit', 'momentum')}::INT
               + {exceeds('rsi', '100 - rsi_limit')}::INT
               + coalesce(surging AND momentum < 0, false)::INT AS downs
    FROM examples, (SELECT unnest([0.1, 0.25, 0.5, 1]::DOUBLE[]) AS momentum_limit),
         (SELECT unnest([20, 30, 40]) AS rsi_limit),
         (SELECT unnest([1.2, 1.5, 2]::DOUBLE[]) AS surge_factor)),
days AS (
    SELECT symbol, trade_date, momentum_limit, rsi_limit, surge_factor, count(*) AS examples,
           sum(if(greatest(ups, downs) >= 2, sign(ups - downs), 0)
               * sign(next_close - close_price))::BIGINT AS tuned_score,
           momentum_limit = 0.5 AND rsi_limit = 30 AND surge_factor = 1.2 AS is_default
    FROM tried GROUP BY ALL),
records AS (
    SELECT *,
           max(tuned_score) FILTER (is_default) OVER (PARTITION BY symbol, trade_date)
               AS default_score,
           sum(tuned_score) OVER (PARTITION BY symbol, momentum_limit, rsi_limit, surge_factor
                                  ORDER BY trade_date) - tuned_score AS earlier
    FROM days)
SELECT * EXCLUDE (is_default, earlier) FROM records
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
    ORDER BY earlier DESC, is_default DESC, momentum_limit, rsi_limit, surge_factor) = 1"""
