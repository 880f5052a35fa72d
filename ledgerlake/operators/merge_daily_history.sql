-- Stored history with the days covered by logged runs replaced by their last valuation.
WITH d AS (
    SELECT portfolio_id, day, total_value, total_profit
    FROM (
        SELECT
            portfolio_id,
            CAST(run_at AS DATE) AS day,
            total_value,
            total_profit,
            row_number() OVER (PARTITION BY portfolio_id, CAST(run_at AS DATE) ORDER BY run_at DESC, run_id DESC) AS rn
        FROM valuation_runs
    )
    WHERE rn = 1
)
SELECT h.* FROM history h
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.portfolio_id = h.portfolio_id AND d.day = h.day)
UNION ALL
SELECT * FROM d
