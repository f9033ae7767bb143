"""DuckDB reference SQL for ``learned_confidence``, the only model query with a closed form."""

from wickline.plans.inputs_sql import BY_WINDOW, SIGNALS

LEARNED_CONFIDENCE = f"""
WITH {SIGNALS},
test_dates AS (
    SELECT * FROM (SELECT DISTINCT window_start::DATE AS test_date FROM frames)
    QUALIFY row_number() OVER (ORDER BY test_date DESC) <= ceil(count(*) OVER () / 4)),
examples AS (
    SELECT concat(sma_bullish::INT, momentum_up::INT, rsi_oversold::INT, volume_up::INT,
                  sma_bearish::INT, momentum_down::INT, rsi_overbought::INT, volume_down::INT)
               AS rule_pattern,
           next_close - close_price AS change,
           lead(window_start) OVER {BY_WINDOW} < (SELECT min(test_date) FROM test_dates) AS trains,
           window_start >= (SELECT min(test_date) FROM test_dates) AS tests
    FROM frames)
SELECT rule_pattern, count(*) FILTER (trains) AS train_examples,
       (count(*) FILTER (trains AND change > 0) + 1) / (train_examples + 2) AS p_up,
       count(*) FILTER (tests) AS test_examples,
       count(*) FILTER (tests AND change > 0) / nullif(test_examples, 0) AS test_rate
FROM examples WHERE change != 0 AND (trains OR tests) GROUP BY rule_pattern"""
