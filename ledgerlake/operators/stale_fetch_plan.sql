-- Stale held assets batched five to a request, never-quoted first, then oldest; two calls per batch within 333.
WITH stale AS (
    SELECT q.asset_id, q.updated_at,
           CAST(epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(q.updated_at) AS DOUBLE) / 1000000.0 AS age_seconds
    FROM quotes q
    WHERE (q.updated_at IS NULL OR q.updated_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 15 MINUTE)
      AND q.asset_id IN (SELECT asset_id FROM ledger)
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY updated_at ASC NULLS FIRST, asset_id) AS INTEGER) AS fetch_rank FROM stale
)
SELECT
    asset_id,
    updated_at,
    age_seconds,
    fetch_rank,
    CAST(ceil(fetch_rank / 5.0) AS INTEGER) AS request_no,
    CAST(ceil(fetch_rank / 5.0) AS INTEGER) * 2 <= 333 AS within_quota
FROM ranked
