-- Purchases and money spent per portfolio and calendar month.
SELECT
    portfolio_id,
    CAST(date_trunc('month', purchased_at) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS n_purchases,
    CAST(count(DISTINCT asset_id) AS BIGINT) AS n_assets,
    CAST(sum(total_cost) AS DECIMAL(38, 2)) AS total_spent
FROM ledger
GROUP BY portfolio_id, CAST(date_trunc('month', purchased_at) AS DATE)
