-- History with the 2025-01-01 row of every fully priced portfolio inserted or replaced.
WITH sums AS (
    SELECT portfolio_id, asset_id, sum(qty) AS s, sum(total_cost) AS c FROM ledger GROUP BY portfolio_id, asset_id
), pos AS (
    SELECT
        s.portfolio_id,
        CAST(trunc(s.s * q.price) AS BIGINT) AS value,
        CAST(trunc(s.s * q.price - s.c) AS BIGINT) AS profit
    FROM sums s LEFT JOIN quotes q ON q.asset_id = s.asset_id
), snap AS (
    SELECT
        portfolio_id,
        DATE '2025-01-01' AS day,
        CAST(sum(value) AS DECIMAL(20, 2)) AS total_value,
        CAST(sum(profit) AS DECIMAL(20, 2)) AS total_profit
    FROM pos
    GROUP BY portfolio_id
    HAVING count(*) FILTER (WHERE value IS NULL) = 0 AND count(*) > 0
)
SELECT h.* FROM history h
WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.portfolio_id = h.portfolio_id AND s.day = h.day)
UNION ALL
SELECT * FROM snap
