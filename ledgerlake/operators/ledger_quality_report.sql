-- Purchases that break the entry rules or cannot be valued.
WITH flags AS (
    SELECT
        l.txn_id,
        (l.qty IS NULL OR l.total_cost IS NULL) AS null_amount,
        (coalesce(l.qty < 0, false) OR coalesce(l.total_cost < 0, false)) AS negative_amount,
        coalesce(l.qty = 0, false) AS zero_qty,
        (q.asset_id IS NULL) AS unregistered_asset,
        (q.asset_id IS NOT NULL AND q.price IS NULL) AS unpriced_asset
    FROM ledger l LEFT JOIN quotes q ON q.asset_id = l.asset_id
)
SELECT * FROM flags
WHERE null_amount OR negative_amount OR zero_qty OR unregistered_asset OR unpriced_asset
