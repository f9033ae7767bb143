"""Shared fragments of the DuckDB reference SQL: cleaned inputs, indicators and signals.

The queries use a single window partition per symbol and hard-code every threshold, so they verify
the Spark implementation independently, with no shared code or constants.
"""

TRADES = """trades AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, trade_time) AS window_start,
           window_start + INTERVAL 10 SECOND AS window_end
    FROM feed_trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND isfinite(price) AND isfinite(size))"""

CLOCKED_TRADES = f"""{TRADES}, clocked AS (
    SELECT *,
           max(trade_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS clock,
           coalesce(clock >= window_end + INTERVAL 1 SECOND, false) AS late
    FROM trades)"""

CANDLE_AGGREGATES = """
    first(price ORDER BY seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY seq) AS close_price, sum(size) AS volume, count(*) AS trade_count"""

CANDLES = """candles AS (
    SELECT * FROM candle_archive
    WHERE symbol IS NOT NULL AND window_start IS NOT NULL AND isfinite(open_price)
      AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
      AND isfinite(volume)
    QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY seq) = 1)"""

BY_WINDOW = "(PARTITION BY symbol ORDER BY window_start)"


def exceeds(left: str, right: str) -> str:
    """Build SQL for ``left > right`` with a 1e-9 relative tolerance; false if either is null."""
    return f"coalesce(({left}) - ({right}) > 1e-9 * greatest(abs({left}), abs({right})), false)"


def rounded(value: str, decimals: int) -> str:
    """Build SQL that rounds ``value`` half to even, treating near ties as exact ties."""
    scaled = f"abs({value}) * 1e{decimals}"
    nearest_int = f"""CASE WHEN abs({scaled} - floor({scaled}) - 0.5) <= 1e-6
                     THEN floor({scaled}) + floor({scaled}) % 2 ELSE floor({scaled} + 0.5) END"""
    return (
        f"(CASE WHEN {value} < 0 THEN -1 ELSE 1 END * ({nearest_int}) / 1e{decimals})"
    )


def signals_subquery(
    source: str, order_by: str = "window_start", size: int = 10
) -> str:
    """Build a subquery that adds indicators, rule flags, signal and confidence to ``source``."""
    window_spec = f"PARTITION BY symbol ORDER BY {order_by}"
    return f"""(
    SELECT *,
        {exceeds('sma_short', 'sma_long')} AS sma_bullish,
        {exceeds('momentum', '0.5')} AS momentum_up,
        {exceeds('30', 'rsi')} AS rsi_oversold,
        coalesce(surge AND momentum > 0, false) AS volume_up,
        {exceeds('sma_long', 'sma_short')} AS sma_bearish,
        {exceeds('-0.5', 'momentum')} AS momentum_down,
        {exceeds('rsi', '70')} AS rsi_overbought,
        coalesce(surge AND momentum < 0, false) AS volume_down,
        sma_bullish::INT + momentum_up::INT + rsi_oversold::INT + volume_up::INT AS bullish_points,
        sma_bearish::INT + momentum_down::INT + rsi_overbought::INT + volume_down::INT
            AS bearish_points,
        CASE WHEN place < {size} THEN 'WAIT'
             WHEN bullish_points > greatest(bearish_points, 1) THEN 'BUY'
             WHEN bearish_points > greatest(bullish_points, 1) THEN 'SELL'
             ELSE 'HOLD' END AS signal,
        CASE WHEN signal = 'WAIT' THEN 0 WHEN signal = 'HOLD' THEN 0.5
             WHEN greatest(bullish_points, bearish_points) = 2 THEN 0.8
             ELSE 0.95 END::DOUBLE AS confidence
    FROM (
        SELECT *,
            {exceeds('volume_short', '1.2 * volume_long')} AS surge,
            100 * (close_price - first_close) / nullif(first_close, 0) AS momentum,
            CASE WHEN losses > 0 THEN 100 * gains / (gains + losses) ELSE 0 END AS rsi,
            CASE WHEN top > bottom THEN (close_price - bottom) / (top - bottom)
                 ELSE 0.5 END AS price_position
        FROM (
            SELECT *,
                avg(close_price) OVER recent AS sma_short, avg(close_price) OVER frame AS sma_long,
                avg(volume) OVER recent AS volume_short, avg(volume) OVER frame AS volume_long,
                first_value(close_price) OVER frame AS first_close,
                max(high_price) OVER frame AS top, min(low_price) OVER frame AS bottom,
                sum(greatest(step, 0)) OVER steps AS gains,
                sum(greatest(-step, 0)) OVER steps AS losses
            FROM (
                SELECT *, row_number() OVER ({window_spec}) AS place,
                       close_price - lag(close_price) OVER ({window_spec}) AS step,
                       lead(close_price) OVER ({window_spec}) AS next_close
                FROM {source})
            WINDOW frame AS ({window_spec} ROWS {size - 1} PRECEDING),
                   steps AS ({window_spec} ROWS {size - 2} PRECEDING),
                   recent AS ({window_spec} ROWS 2 PRECEDING))))"""


SIGNALS = f"""{CANDLES}, signals AS {signals_subquery('candles')},
    frames AS (SELECT * FROM signals WHERE place >= 10)"""

RECORD_COLUMNS = f"""
    signal, confidence,
    CASE WHEN place < 10 THEN 'Collecting data (' || place || '/10)' END AS wait_reason,
    CASE WHEN place >= 10 THEN coalesce(nullif(concat_ws('; ',
        CASE WHEN sma_bullish THEN 'SMA crossover bullish' END,
        CASE WHEN momentum_up THEN printf('Positive momentum (%.2f%%)', {rounded('momentum', 2)})
        END,
        CASE WHEN rsi_oversold THEN printf('RSI oversold (%.1f)', {rounded('rsi', 1)}) END,
        CASE WHEN volume_up THEN 'Volume confirming uptrend' END,
        CASE WHEN sma_bearish THEN 'SMA crossover bearish' END,
        CASE WHEN momentum_down THEN printf('Negative momentum (%.2f%%)', {rounded('momentum', 2)})
        END,
        CASE WHEN rsi_overbought THEN printf('RSI overbought (%.1f)', {rounded('rsi', 1)}) END,
        CASE WHEN volume_down THEN 'Volume confirming downtrend' END
    ), ''), 'No clear trend detected') END AS reasons,
    CASE WHEN place >= 10 THEN {rounded('sma_short', 4)} END AS sma_short,
    CASE WHEN place >= 10 THEN {rounded('sma_long', 4)} END AS sma_long,
    CASE WHEN place >= 10 THEN {rounded('momentum', 2)} END AS momentum,
    CASE WHEN place >= 10 THEN {rounded('rsi', 1)} END AS rsi,
    CASE WHEN place >= 10 THEN {rounded('price_position', 2)} END AS price_position,
    CASE WHEN place >= 10 THEN close_price END AS current_price"""

# DuckDB accepts NaN, Infinity and trailing commas, so reject them explicitly as non-standard JSON.
PAYLOAD = r"""CASE WHEN json_valid(msg_value) AND NOT regexp_matches(
        regexp_replace(msg_value, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END"""


def _parse_number(field: str) -> str:
    return f"""CASE WHEN json_type(payload, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN try_cast(payload ->> '{field}' AS DOUBLE) END AS {field}"""


def _parse_window_time(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
    return f"""CASE WHEN regexp_full_match(payload ->> '{field}', '{pattern}')
                    THEN try_cast(payload ->> '{field}' AS TIMESTAMP) END AS {field}"""


TRADE_MESSAGES = rf"""messages AS (
    SELECT *, replace(left(time_text, 23), 'T', ' ') AS cut_text,
        CASE WHEN regexp_full_match(cut_text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
             THEN try_cast(cut_text AS TIMESTAMP) END AS cut_time,
        CASE WHEN regexp_full_match(time_text,
                      '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)?')
             THEN try_cast(regexp_extract(time_text, '^.{{19}}(\.\d{{1,3}})?') AS TIMESTAMP)
                  - coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]\d\d:\d\d$'), '+')
                                      || ':00' AS INTERVAL), INTERVAL 0 SECOND) END AS iso_time
    FROM (
        SELECT *, payload ->> 'symbol' AS symbol, {_parse_number('price')}, {_parse_number('size')},
               payload ->> 'exchange' AS exchange, payload ->> 'timestamp' AS time_text,
               payload ->> 'ingestion_time' AS ingestion_time,
               row_number() OVER (ORDER BY log_offset, log_partition) AS seq
        FROM (SELECT *, {PAYLOAD} AS payload FROM trade_log)))"""

POLLS = f"""polls AS (
    SELECT *,
        CASE WHEN json_type(payload, '$.symbol') = 'VARCHAR' THEN payload ->> 'symbol' END
            AS symbol,
        {_parse_window_time('window_start')}, {_parse_window_time('window_end')},
        {_parse_number('open_price')}, {_parse_number('high_price')}, {_parse_number('low_price')},
        {_parse_number('close_price')}, {_parse_number('volume')},
        CASE WHEN json_type(payload, '$.trade_count') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(payload ->> 'trade_count' AS BIGINT) END AS trade_count
    FROM (SELECT *, {PAYLOAD} AS payload FROM candle_log)),
delivered AS (
    SELECT seq, symbol, window_start, window_end, open_price, high_price, low_price, close_price,
           volume, trade_count
    FROM polls
    WHERE poll_error IS NULL AND symbol IS NOT NULL
      AND open_price + high_price + low_price + close_price + volume IS NOT NULL)"""
