-- The ledger plus accepted submissions, numbered after the largest stored id in seq order.
WITH forms AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy_no FROM purchase_forms) WHERE copy_no = 1
), cleaned AS (
    SELECT
        *,
        regexp_replace(regexp_extract(asset_label, '^[^,]([^,]*),', 1), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS label_id,
        regexp_replace(qty, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS qty_text,
        regexp_replace(total_cost, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS cost_text
    FROM forms
), parsed AS (
    SELECT
        seq,
        submitted_at,
        portfolio_id,
        CASE WHEN regexp_full_match(label_id, '[0-9]{1,18}') THEN CAST(label_id AS BIGINT) END AS asset_id,
        CASE WHEN regexp_full_match(qty_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(qty_text AS DECIMAL(30, 15)) END AS qty,
        CASE WHEN regexp_full_match(cost_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(cost_text AS DECIMAL(20, 2)) END AS total_cost,
        regexp_matches(qty_text, '^-[0-9.]*[1-9]') AS negative_qty,
        regexp_matches(cost_text, '^-[0-9.]*[1-9]') AS negative_cost
    FROM cleaned
), judged AS (
    SELECT
        *,
        CASE
            WHEN asset_id IS NULL THEN 'asset id missing from label'
            WHEN qty IS NULL THEN 'quantity is not a number'
            WHEN total_cost IS NULL THEN 'total cost is not a number'
            WHEN negative_qty THEN 'quantity below zero'
            WHEN negative_cost THEN 'total cost below zero'
        END AS reject_reason
    FROM parsed
),
validated AS (
    SELECT seq, submitted_at, portfolio_id, asset_id, qty, total_cost, reject_reason IS NULL AS accepted FROM judged
)
SELECT txn_id, portfolio_id, asset_id, qty, total_cost, purchased_at FROM ledger
UNION ALL
SELECT
    (SELECT coalesce(max(txn_id), 0) FROM ledger) + row_number() OVER (ORDER BY seq) AS txn_id,
    portfolio_id,
    asset_id,
    qty,
    total_cost,
    submitted_at AS purchased_at
FROM validated
WHERE accepted
