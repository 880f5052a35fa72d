-- Purchases named by delete requests, with the legacy and the correct profit.
SELECT
    l.txn_id,
    q.logo,
    CAST(l.purchased_at AS DATE) AS purchase_day,
    CAST(round(l.qty, 2) AS DECIMAL(30, 2)) AS qty,
    q.symbol,
    q.name,
    l.total_cost,
    CAST(round(l.qty * (q.price - l.total_cost)) AS BIGINT) AS legacy_pnl,
    CAST(round(l.qty * q.price - l.total_cost) AS BIGINT) AS pnl
FROM ledger l
LEFT JOIN quotes q ON q.asset_id = l.asset_id
WHERE l.txn_id IN (SELECT txn_id FROM ledger_edits WHERE action = 'delete')
