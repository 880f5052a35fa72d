-- Each portfolio's last valuation run of every day (greatest run_at, then run_id).
SELECT portfolio_id, day, total_value, total_profit, run_id
FROM (
    SELECT
        portfolio_id,
        CAST(run_at AS DATE) AS day,
        total_value,
        total_profit,
        run_id,
        row_number() OVER (PARTITION BY portfolio_id, CAST(run_at AS DATE) ORDER BY run_at DESC, run_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM valuation_runs)
)
WHERE rn = 1
