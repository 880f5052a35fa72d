-- Per-portfolio totals from the truncated per-holding figures.
WITH sums AS (
    SELECT portfolio_id, asset_id, sum(qty) AS s, sum(total_cost) AS c FROM ledger GROUP BY portfolio_id, asset_id
), pos AS (
    SELECT
        s.portfolio_id,
        CAST(trunc(s.s * q.price) AS BIGINT) AS value,
        CAST(trunc(s.s * q.price - s.c) AS BIGINT) AS profit
    FROM sums s LEFT JOIN quotes q ON q.asset_id = s.asset_id
)
SELECT
    portfolio_id,
    CAST(sum(value) AS BIGINT) AS total_value,
    CAST(sum(profit) AS BIGINT) AS total_profit,
    CAST(count(*) AS BIGINT) AS n_assets,
    CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_unpriced
FROM pos
GROUP BY portfolio_id
