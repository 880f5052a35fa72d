-- Every purchase with its rounded profit at the stored price, highest id first.
SELECT
    l.txn_id,
    l.portfolio_id,
    l.asset_id,
    q.logo,
    CAST(l.purchased_at AS DATE) AS purchase_day,
    CAST(round(l.qty, 3) AS DECIMAL(30, 3)) AS qty,
    q.symbol,
    q.name,
    l.total_cost,
    CAST(round(l.qty * q.price - l.total_cost) AS BIGINT) AS pnl
FROM ledger l
LEFT JOIN quotes q ON q.asset_id = l.asset_id
ORDER BY l.txn_id DESC
