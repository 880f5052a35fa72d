-- Holdings per asset: exact sums, quantity to 3 places, value and profit truncated toward zero.
WITH sums AS (
    SELECT asset_id, sum(qty) AS s, sum(total_cost) AS c
    FROM ledger
    GROUP BY asset_id
)
SELECT
    s.asset_id,
    q.logo,
    q.price,
    CAST(round(s.s, 3) AS DECIMAL(38, 3)) AS qty,
    q.symbol,
    q.name,
    CAST(trunc(s.s * q.price) AS BIGINT) AS value,
    CAST(trunc(s.s * q.price - s.c) AS BIGINT) AS profit,
    q.pct_24h,
    q.pct_7d,
    q.trend_24h,
    q.trend_7d
FROM sums s
LEFT JOIN quotes q ON q.asset_id = s.asset_id
ORDER BY s.asset_id
