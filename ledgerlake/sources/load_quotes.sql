-- The stored quote table, unchanged.
SELECT asset_id, price, logo, updated_on, updated_at, pct_24h, pct_7d, trend_24h, trend_7d, symbol, name FROM quotes
