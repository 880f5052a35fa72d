-- Every stored quote plus a key-only row for each held asset without one.
SELECT * FROM quotes
UNION ALL
SELECT
    asset_id,
    CAST(NULL AS DECIMAL(20, 2)) AS price,
    CAST(NULL AS VARCHAR) AS logo,
    CAST(NULL AS DATE) AS updated_on,
    CAST(NULL AS TIMESTAMP) AS updated_at,
    CAST(NULL AS DECIMAL(20, 2)) AS pct_24h,
    CAST(NULL AS DECIMAL(20, 2)) AS pct_7d,
    CAST(NULL AS VARCHAR) AS trend_24h,
    CAST(NULL AS VARCHAR) AS trend_7d,
    CAST(NULL AS VARCHAR) AS symbol,
    CAST(NULL AS VARCHAR) AS name
FROM (SELECT DISTINCT asset_id FROM ledger WHERE asset_id NOT IN (SELECT asset_id FROM quotes))
