-- Recorded days with both amounts, as whole numbers, in date order per portfolio.
SELECT
    portfolio_id,
    day,
    CAST(trunc(total_value) AS BIGINT) AS total_value,
    CAST(trunc(total_profit) AS BIGINT) AS total_profit
FROM history
WHERE total_value IS NOT NULL AND total_profit IS NOT NULL
ORDER BY portfolio_id, day
