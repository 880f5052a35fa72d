-- Day-over-day change of each portfolio's recorded value and profit.
WITH s AS (
    SELECT portfolio_id, day,
           CAST(trunc(total_value) AS BIGINT) AS total_value,
           CAST(trunc(total_profit) AS BIGINT) AS total_profit
    FROM history
    WHERE total_value IS NOT NULL AND total_profit IS NOT NULL
)
SELECT
    portfolio_id,
    day,
    total_value,
    total_profit,
    lag(day) OVER w AS previous_day,
    total_value - lag(total_value) OVER w AS value_change,
    total_profit - lag(total_profit) OVER w AS profit_change
FROM s
WINDOW w AS (PARTITION BY portfolio_id ORDER BY day)
