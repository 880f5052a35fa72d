-- For every held asset: purchases, registration, quote age at 2025-01-01 and staleness.
WITH counts AS (
    SELECT asset_id, count(*) AS n_purchases FROM ledger GROUP BY asset_id
)
SELECT
    c.asset_id,
    CAST(c.n_purchases AS BIGINT) AS n_purchases,
    (q.asset_id IS NOT NULL) AS registered,
    q.updated_at,
    CAST(epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(q.updated_at) AS DOUBLE) / 1000000.0 AS age_seconds,
    (q.asset_id IS NOT NULL
        AND (q.updated_at IS NULL OR q.updated_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 15 MINUTE)) AS stale
FROM counts c
LEFT JOIN quotes q ON q.asset_id = c.asset_id
