-- Held assets without a quote row or without a stored price.
SELECT
    l.asset_id,
    bool_or(q.asset_id IS NOT NULL) AS registered,
    CAST(count(*) AS BIGINT) AS n_purchases,
    CAST(count(DISTINCT l.portfolio_id) AS BIGINT) AS n_portfolios,
    CAST(sum(l.qty) AS DECIMAL(38, 15)) AS qty_sum
FROM ledger l
LEFT JOIN quotes q ON q.asset_id = l.asset_id
WHERE q.asset_id IS NULL OR q.price IS NULL
GROUP BY l.asset_id
