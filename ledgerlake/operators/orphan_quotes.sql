-- Stored quotes of assets no purchase refers to.
SELECT
    q.asset_id,
    q.symbol,
    q.name,
    q.updated_at,
    (q.price IS NULL AND q.updated_at IS NULL) AS key_only
FROM quotes q
WHERE q.asset_id NOT IN (SELECT asset_id FROM ledger)
