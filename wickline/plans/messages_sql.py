"""DuckDB SQL equivalents of the trade log and candle log queries."""

from wickline.plans.inputs_sql import CANDLE_AGGREGATES, PAYLOAD, POLLS, TRADE_MESSAGES

TRADE_DECODE = f"""
WITH {TRADE_MESSAGES}
SELECT log_partition, log_offset, symbol, price, size, exchange, time_text, ingestion_time
FROM messages WHERE payload IS NOT NULL"""

EVENT_TIME_PARSE = f"""
WITH {TRADE_MESSAGES}
SELECT log_partition, log_offset, cut_time, iso_time,
       CASE WHEN cut_time IS NULL AND iso_time IS NULL THEN 'unreadable'
            WHEN cut_time IS NULL THEN 'iso_only' WHEN iso_time IS NULL THEN 'cut_only'
            WHEN cut_time = iso_time THEN 'same' ELSE 'differs' END AS verdict
FROM messages WHERE payload IS NOT NULL"""

MISREAD_TIME_CANDLES = f"""
WITH {TRADE_MESSAGES},
candles AS (
    SELECT reading, symbol, time_bucket(INTERVAL 10 SECOND, moment) AS window_start,
           list(seq ORDER BY seq) AS members, {CANDLE_AGGREGATES}
    FROM messages UNPIVOT (moment FOR reading IN (cut_time, iso_time))
    WHERE symbol IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT symbol, window_start,
       CASE WHEN cut.members IS NULL THEN 'missing' WHEN iso.members IS NULL THEN 'phantom'
            ELSE 'distorted' END AS finding,
       coalesce(cut.trade_count, 0) AS live_trades, cut.close_price AS live_close,
       cut.volume AS live_volume, coalesce(iso.trade_count, 0) AS true_trades,
       iso.close_price AS true_close, iso.volume AS true_volume
FROM (SELECT * FROM candles WHERE reading = 'cut_time') cut
FULL JOIN (SELECT * FROM candles WHERE reading = 'iso_time') iso USING (symbol, window_start)
WHERE cut.members IS DISTINCT FROM iso.members"""

TRADE_QUARANTINE = f"""
WITH {TRADE_MESSAGES}
SELECT log_partition, log_offset,
       CASE WHEN msg_value IS NULL THEN 'no_payload' WHEN payload IS NULL THEN 'malformed'
            WHEN symbol IS NULL THEN 'no_symbol' WHEN price IS NULL THEN 'bad_price'
            WHEN cut_time IS NULL THEN 'bad_time' END AS reason,
       msg_value
FROM messages WHERE reason IS NOT NULL"""

TRADE_LOG_DEDUP = """
SELECT log_partition, log_offset, msg_key, count(*) OVER alike AS copies,
       max(log_time) OVER alike AS last_logged
FROM trade_log WHERE msg_value IS NOT NULL
WINDOW alike AS (PARTITION BY msg_key, msg_value)
QUALIFY row_number() OVER (alike ORDER BY log_offset, log_partition) = 1"""

CANDLE_DECODE = f"WITH {POLLS} SELECT * FROM delivered"

CANDLE_QUARANTINE = f"""
WITH {POLLS}
SELECT seq,
       CASE WHEN poll_error IS NOT NULL THEN 'transport_error'
            WHEN msg_value IS NULL THEN 'no_payload' WHEN payload IS NULL THEN 'malformed'
            ELSE 'missing_field' END AS reason,
       CASE WHEN reason != 'missing_field' THEN poll_error WHEN symbol IS NULL THEN 'symbol'
            WHEN open_price IS NULL THEN 'open_price' WHEN high_price IS NULL THEN 'high_price'
            WHEN low_price IS NULL THEN 'low_price' WHEN close_price IS NULL THEN 'close_price'
            ELSE 'volume' END AS detail,
       msg_value
FROM polls ANTI JOIN delivered USING (seq)
WHERE poll_error IS DISTINCT FROM 'partition_eof'"""

MESSAGE_FIELD_PROFILE = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY log_name) AS log_messages
    FROM (SELECT 'trade_log' AS log_name, {PAYLOAD} AS payload FROM trade_log
          UNION ALL SELECT 'candle_log', {PAYLOAD} FROM candle_log)
    WHERE payload IS NOT NULL),
fields AS (
    SELECT *, lower(json_type(payload, '/' || field_name)) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(payload))) AS field_name FROM objects))
SELECT log_name, field_name,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('double', 'bigint', 'ubigint') THEN 'number' ELSE kind END AS json_type,
       count(*) AS messages, count(*) / min(log_messages) AS message_share
FROM fields GROUP BY ALL"""

DELIVERY_AUDIT = """
WITH reports AS (
    SELECT *, date_trunc('hour', reported_at) AS hour_start,
           count(*) OVER (PARTITION BY topic, log_partition, hour_start, error_text) AS alike
    FROM (SELECT DISTINCT * FROM delivery_reports))
SELECT topic, log_partition, hour_start, count(*) - count(error_text) AS delivered,
       count(error_text) AS failed,
       first(error_text ORDER BY alike DESC, error_text) FILTER (error_text IS NOT NULL)
           AS top_error
FROM reports GROUP BY topic, log_partition, hour_start"""

DELIVERY_RECONCILIATION = """
WITH acknowledged AS (
    SELECT topic, log_partition, log_offset, min(msg_key) AS msg_key, min(reported_at) AS seen_at
    FROM delivery_reports
    WHERE error_text IS NULL AND log_partition IS NOT NULL AND log_offset IS NOT NULL
    GROUP BY ALL)
SELECT topic, log_partition, log_offset, 'lost' AS finding, msg_key, seen_at
FROM acknowledged ANTI JOIN trade_log USING (topic, log_partition, log_offset)
UNION ALL
SELECT topic, log_partition, log_offset, 'unconfirmed', msg_key, log_time
FROM trade_log ANTI JOIN acknowledged USING (topic, log_partition, log_offset)"""


def _repair_number(field: str) -> str:
    pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    value = f"try_cast(payload ->> '{field}' AS DOUBLE)"
    is_number = (
        f"regexp_full_match(payload ->> '{field}', '{pattern}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_number} THEN {value} END AS {field}"


QUARANTINE_REPLAY_JOB = f"""
WITH {TRADE_MESSAGES},
mended AS (
    SELECT log_partition, log_offset, coalesce(symbol, msg_key) AS symbol,
           {_repair_number('price')}, {_repair_number('size')}, exchange,
           coalesce(iso_time, cut_time,
                    epoch_ms(try_cast(regexp_extract(time_text, '^[0-9]{{13}}$') AS BIGINT)))
               AS event_time
    FROM messages)
SELECT log_partition, log_offset, reason, if(price IS NULL, 'kept', 'replayed') AS outcome,
       symbol, price, size, exchange, event_time
FROM ({TRADE_QUARANTINE})
LEFT JOIN (FROM mended WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL)
    USING (log_partition, log_offset)"""

PARTITION_WATERMARK_STALLS = f"""
WITH {TRADE_MESSAGES},
used AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, cut_time) AS window_start
    FROM messages WHERE symbol IS NOT NULL AND price IS NOT NULL AND cut_time IS NOT NULL),
passes AS (
    SELECT *, (SELECT min(log_time) FROM used
               WHERE used.log_partition = p.log_partition
                 AND cut_time >= w.window_start + INTERVAL 11 SECOND) AS passed
    FROM (SELECT DISTINCT window_start FROM used) w,
         (SELECT DISTINCT log_partition FROM trade_log) p),
releases AS (
    SELECT window_start, min(passed) OVER (PARTITION BY window_start) AS first_pass,
           passed AS released_at, log_partition AS holding_partition
    FROM passes QUALIFY row_number() OVER (
        PARTITION BY window_start ORDER BY passed DESC NULLS FIRST, log_partition) = 1)
SELECT DISTINCT symbol, window_start, first_pass, released_at,
       epoch_us(released_at) - epoch_us(first_pass) AS stall_us, holding_partition
FROM used JOIN releases USING (window_start)
WHERE released_at IS NULL OR log_time <= released_at"""
