"""DuckDB reference SQL for the candle history queries."""

from wickline.plans.inputs_sql import BY_WINDOW, CANDLES, POLLS, SIGNALS

_VALUE_COLUMNS = "open_price, high_price, low_price, close_price, volume, trade_count"

CANDLE_STORE_UPSERT = f"""
WITH {CANDLES}, {POLLS},
versions AS (
    SELECT symbol, window_start, {_VALUE_COLUMNS}, false AS is_update FROM candles
    UNION ALL
    SELECT symbol, window_start, {_VALUE_COLUMNS}, true FROM delivered WHERE window_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY seq DESC) = 1)
SELECT symbol, window_start, {_VALUE_COLUMNS},
       CASE WHEN NOT is_update THEN 'kept' WHEN count(*) OVER candle = 1 THEN 'inserted'
            WHEN count(*) OVER (PARTITION BY symbol, window_start, {_VALUE_COLUMNS}) = 2 THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM versions
WINDOW candle AS (PARTITION BY symbol, window_start)
QUALIFY row_number() OVER (candle ORDER BY is_update DESC) = 1"""

CANDLE_QUALITY_AUDIT = f"""
WITH landed AS (
    SELECT DISTINCT *,
           coalesce(symbol IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
                    AND trade_count IS NOT NULL AND isfinite(open_price) AND isfinite(high_price)
                    AND isfinite(low_price) AND isfinite(close_price) AND isfinite(volume), false)
               AS complete
    FROM candle_archive),
compared AS (
    SELECT *, seq > first_value(seq) OVER sends AS again,
           [{_VALUE_COLUMNS}] = first_value([{_VALUE_COLUMNS}]) OVER sends AS same,
           max(window_start) OVER (PARTITION BY symbol ORDER BY seq) AS newest
    FROM landed WHERE complete WINDOW sends AS (PARTITION BY symbol, window_start ORDER BY seq)),
faults AS (
    SELECT seq, 'incomplete' AS fault, symbol, window_start FROM landed WHERE NOT complete
    UNION ALL
    SELECT seq, unnest([
        CASE WHEN low_price > open_price OR low_price > close_price OR high_price < open_price
                  OR high_price < close_price THEN 'price_order' END,
        CASE WHEN least({_VALUE_COLUMNS}) <= 0 THEN 'not_positive' END,
        CASE WHEN epoch_us(window_start) % 10000000 != 0
                  OR window_end != window_start + INTERVAL 10 SECOND THEN 'bad_window' END,
        CASE WHEN again AND same THEN 'redelivered' WHEN again THEN 'restated' END,
        CASE WHEN newest > window_start THEN 'out_of_order' END]), symbol, window_start
    FROM compared)
SELECT * FROM faults WHERE fault IS NOT NULL"""

CANDLE_BUFFER = f"""
WITH {CANDLES}
SELECT symbol, (row_number() OVER {BY_WINDOW})::INT AS slot, window_start, high_price, low_price,
       close_price, volume, count(*) OVER (PARTITION BY symbol) = 10 AS warm
FROM (SELECT * FROM candles
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) <= 10)"""

CANDLE_ROLLUP = f"""
WITH {CANDLES}
SELECT width_seconds, symbol, time_bucket(to_seconds(width_seconds), window_start) AS period_start,
       first(open_price ORDER BY window_start) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY window_start) AS close_price,
       sum(volume) AS volume, coalesce(sum(trade_count), 0)::BIGINT AS trade_count,
       count(*) AS candles
FROM (SELECT *, unnest([60, 3600, 86400]) AS width_seconds FROM candles) GROUP BY 1, 2, 3"""

CANDLE_GAP_FILL = f"""
WITH {CANDLES}
SELECT symbol, window_start, {_VALUE_COLUMNS}, false AS filled FROM candles
UNION ALL
SELECT symbol, unnest(range(window_start + INTERVAL 10 SECOND, next_start, INTERVAL 10 SECOND)),
       close_price, close_price, close_price, close_price, 0, 0, true
FROM (SELECT *, lead(window_start) OVER {BY_WINDOW} AS next_start FROM candles)
WHERE next_start <= window_start + INTERVAL 300 SECOND"""

ROLLING_INDICATORS = f"""
WITH {SIGNALS}
SELECT symbol, window_start, close_price, sma_short, sma_long, volume_short, volume_long, surge,
       momentum, rsi, price_position
FROM frames"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {CANDLES},
closes AS MATERIALIZED (SELECT *, row_number() OVER {BY_WINDOW} AS place FROM candles),
averages AS (
    SELECT symbol, window_start, close_price AS ema_short, close_price AS ema_long, place
    FROM closes WHERE place = 1
    UNION ALL
    SELECT c.symbol, c.window_start, (c.close_price + ema_short) / 2,
           (2 * c.close_price + 9 * ema_long) / 11, c.place
    FROM averages a JOIN closes c ON c.symbol = a.symbol AND c.place = a.place + 1)
SELECT symbol, window_start, ema_short, ema_long FROM averages"""

WILDER_RSI = f"""
WITH RECURSIVE {SIGNALS},
steps AS MATERIALIZED (SELECT * FROM frames),
smoothed AS (
    SELECT symbol, window_start, close_price, place, gains / 9 AS gain, losses / 9 AS loss
    FROM steps WHERE place = 10
    UNION ALL
    SELECT c.symbol, c.window_start, c.close_price, c.place,
           (8 * gain + greatest(c.step, 0)) / 9, (8 * loss + greatest(-c.step, 0)) / 9
    FROM smoothed s JOIN steps c ON c.symbol = s.symbol AND c.place = s.place + 1)
SELECT symbol, window_start,
       CASE WHEN gain + loss <= 1e-12 * abs(close_price) THEN 50
            ELSE 100 * gain / (gain + loss) END AS smoothed_rsi
FROM smoothed"""

SMA_CROSSOVERS = f"""
WITH {SIGNALS}
SELECT symbol, window_start, CASE WHEN sma_bullish THEN 'bullish' ELSE 'bearish' END AS direction,
       close_price, sma_short, sma_long
FROM frames WHERE sma_bullish OR sma_bearish
QUALIFY sma_bullish != lag(sma_bullish) OVER {BY_WINDOW}"""

MOMENTUM_LEADERS = f"""
WITH {SIGNALS},
closing AS (
    SELECT symbol, window_start, momentum, date_trunc('hour', window_start) AS hour_start,
           CASE WHEN momentum > 0 THEN 'gainer' WHEN momentum < 0 THEN 'loser' END AS side
    FROM frames
    QUALIFY row_number() OVER (PARTITION BY symbol, hour_start ORDER BY window_start DESC) = 1)
SELECT hour_start, side,
       (row_number() OVER (PARTITION BY hour_start, side
                           ORDER BY round(abs(momentum), 8) DESC, symbol))::INT AS place,
       symbol, window_start, momentum
FROM closing WHERE side IS NOT NULL QUALIFY place <= 10"""

VOLUME_SURGES = f"""
WITH {SIGNALS}
SELECT symbol, window_start::DATE AS trade_date, count(*) AS candles,
       count(*) FILTER (surge) AS surges,
       count(*) FILTER (surge AND momentum > 0) AS rising_surges,
       count(*) FILTER (surge AND momentum < 0) AS falling_surges,
       max(volume_short / volume_long) FILTER (volume_long > 0) AS peak_ratio
FROM frames GROUP BY ALL"""

RSI_EXTREME_EPISODES = f"""
WITH {SIGNALS},
zoned AS (
    SELECT *, CASE WHEN rsi_oversold THEN 'oversold' ELSE 'overbought' END AS rsi_zone,
           place - row_number() OVER (PARTITION BY symbol, rsi_zone ORDER BY place) AS run
    FROM frames WHERE rsi_oversold OR rsi_overbought)
SELECT symbol, min(window_start) AS first_window, max(window_start) AS last_window, rsi_zone,
       count(*) AS candles,
       CASE WHEN rsi_zone = 'oversold' THEN min(rsi) ELSE max(rsi) END AS extreme_rsi
FROM zoned GROUP BY symbol, rsi_zone, run"""

RANGE_BREAKOUTS = f"""
WITH {CANDLES},
ranged AS (
    SELECT *, max(high_price) OVER earlier AS range_high, min(low_price) OVER earlier AS range_low
    FROM candles
    WINDOW earlier AS (PARTITION BY symbol ORDER BY window_start
                       ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 10)
SELECT symbol, window_start,
       CASE WHEN close_price > range_high THEN 'up' WHEN close_price < range_low THEN 'down' END
           AS direction,
       close_price, range_high, range_low
FROM ranged WHERE direction IS NOT NULL"""

CORRELATED_SYMBOLS = f"""
WITH minutes AS (FROM ({CANDLE_ROLLUP}) WHERE width_seconds = 60 AND close_price > 0),
changes AS (
    SELECT b.symbol, b.period_start, ln(b.close_price / a.close_price) AS change
    FROM minutes a JOIN minutes b
      ON a.symbol = b.symbol AND b.period_start = a.period_start + INTERVAL 1 MINUTE),
pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS shared_minutes,
           corr(a.change, b.change) AS correlation
    FROM changes a JOIN changes b ON a.period_start = b.period_start AND a.symbol != b.symbol
    GROUP BY 1, 2
    HAVING count(*) >= 20 AND least(stddev_pop(a.change), stddev_pop(b.change)) > 1e-9)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 8) DESC, peer)::INT
           AS place,
       peer, shared_minutes, correlation
FROM pairs WHERE round(correlation, 8) > 0 QUALIFY place <= 5"""
