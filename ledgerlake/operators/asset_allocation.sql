-- Each priced holding's share of its portfolio's priced value.
WITH sums AS (
    SELECT portfolio_id, asset_id, sum(qty) AS s FROM ledger GROUP BY portfolio_id, asset_id
), pos AS (
    SELECT s.portfolio_id, s.asset_id, q.symbol, CAST(trunc(s.s * q.price) AS BIGINT) AS value
    FROM sums s LEFT JOIN quotes q ON q.asset_id = s.asset_id
), priced AS (
    SELECT *, CAST(sum(value) OVER (PARTITION BY portfolio_id) AS BIGINT) AS portfolio_value
    FROM pos WHERE value IS NOT NULL
)
SELECT
    portfolio_id,
    asset_id,
    symbol,
    value,
    portfolio_value,
    CASE WHEN portfolio_value > 0 THEN CAST(value AS DOUBLE) / CAST(portfolio_value AS DOUBLE) END AS share
FROM priced
