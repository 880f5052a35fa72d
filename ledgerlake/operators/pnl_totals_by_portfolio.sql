-- Per portfolio: purchases, purchases without a profit figure, sum of rounded profits.
WITH pnl AS (
    SELECT l.portfolio_id, CAST(round(l.qty * q.price - l.total_cost) AS BIGINT) AS pnl
    FROM ledger l LEFT JOIN quotes q ON q.asset_id = l.asset_id
)
SELECT
    portfolio_id,
    CAST(count(*) AS BIGINT) AS n_purchases,
    CAST(count(*) FILTER (WHERE pnl IS NULL) AS BIGINT) AS n_unpriced,
    CAST(sum(pnl) AS BIGINT) AS pnl_sum
FROM pnl
GROUP BY portfolio_id
