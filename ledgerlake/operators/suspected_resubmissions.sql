-- Brute force: the highest lower id with equal content purchased 0 to 10 minutes earlier.
WITH pairs AS (
    SELECT
        r.txn_id,
        s.txn_id AS original_txn_id,
        epoch_us(r.purchased_at) - epoch_us(s.purchased_at) AS gap_us
    FROM ledger r
    JOIN ledger s
      ON s.portfolio_id = r.portfolio_id AND s.asset_id = r.asset_id
     AND s.qty = r.qty AND s.total_cost = r.total_cost
     AND s.txn_id < r.txn_id
    WHERE epoch_us(r.purchased_at) - epoch_us(s.purchased_at) BETWEEN 0 AND 600000000
)
SELECT txn_id, original_txn_id, CAST(gap_us AS DOUBLE) / 1000000.0 AS gap_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY original_txn_id DESC) AS rn FROM pairs
)
WHERE rn = 1
