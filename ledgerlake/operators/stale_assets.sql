-- Held, registered assets never quoted or quoted more than 15 minutes before 2025-01-01.
SELECT DISTINCT q.asset_id
FROM quotes q
WHERE (q.updated_at IS NULL OR q.updated_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 15 MINUTE)
  AND q.asset_id IN (SELECT asset_id FROM ledger)
