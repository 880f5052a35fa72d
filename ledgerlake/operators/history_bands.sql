-- The series with each portfolio's value floor and profit floor.
WITH s AS (
    SELECT
        portfolio_id,
        day,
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
    min(total_value) OVER (PARTITION BY portfolio_id) AS value_floor,
    CASE WHEN min(total_profit) OVER (PARTITION BY portfolio_id) < 0 THEN CAST(0 AS BIGINT)
         ELSE min(total_profit) OVER (PARTITION BY portfolio_id) END AS profit_floor
FROM s
