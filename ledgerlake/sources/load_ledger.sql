-- The stored ledger, unchanged.
SELECT txn_id, portfolio_id, asset_id, qty, total_cost, purchased_at FROM ledger
