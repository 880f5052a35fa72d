-- Typed purchase fields from raw submissions, one row per seq; nothing rejected.
WITH forms AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy_no FROM purchase_forms) WHERE copy_no = 1
), cleaned AS (
    SELECT
        *,
        regexp_replace(regexp_extract(asset_label, '^[^,]([^,]*),', 1), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS label_id,
        regexp_replace(qty, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS qty_text,
        regexp_replace(total_cost, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS cost_text
    FROM forms
)
SELECT
    seq,
    submitted_at,
    portfolio_id,
    CASE WHEN regexp_full_match(label_id, '[0-9]{1,18}') THEN CAST(label_id AS BIGINT) END AS asset_id,
    CASE WHEN regexp_full_match(qty_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(qty_text AS DECIMAL(30, 15)) END AS qty,
    CASE WHEN regexp_full_match(cost_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(cost_text AS DECIMAL(20, 2)) END AS total_cost
FROM cleaned
