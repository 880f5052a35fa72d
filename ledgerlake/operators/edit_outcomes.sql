-- What became of each edit request when the batch is applied in seq order.
WITH edits AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy_no FROM ledger_edits) WHERE copy_no = 1
), cleaned AS (
    SELECT
        *,
        regexp_replace(qty, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS qty_text,
        regexp_replace(total_cost, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS cost_text
    FROM edits
), parsed AS (
    SELECT
        seq,
        requested_at,
        action,
        txn_id,
        CASE WHEN action IS DISTINCT FROM 'delete'
              AND regexp_full_match(qty_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(qty_text AS DECIMAL(30, 15)) END AS qty,
        CASE WHEN action IS DISTINCT FROM 'delete'
              AND regexp_full_match(cost_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(cost_text AS DECIMAL(20, 2)) END AS total_cost,
        coalesce(regexp_matches(qty_text, '^-[0-9.]*[1-9]'), false) AS negative_qty,
        coalesce(regexp_matches(cost_text, '^-[0-9.]*[1-9]'), false) AS negative_cost,
        coalesce(TRY_CAST(cost_text AS DECIMAL(38, 18)) = round(TRY_CAST(cost_text AS DECIMAL(38, 18)), 2), false) AS whole_cents
    FROM cleaned
), judged AS (
    SELECT
        *,
        CASE
            WHEN action = 'delete' THEN NULL
            WHEN action = 'update' THEN
                CASE
                    WHEN qty IS NULL THEN 'quantity is not a number'
                    WHEN total_cost IS NULL THEN 'total cost is not a number'
                    WHEN negative_qty THEN 'quantity below zero'
                    WHEN negative_cost THEN 'total cost below zero'
                    WHEN NOT whole_cents THEN 'total cost is not a whole number of cents'
                END
            ELSE 'unknown action: ' || coalesce(action, 'NULL')
        END AS reject_reason
    FROM parsed
),
validated AS (
    SELECT seq, action, txn_id, qty, total_cost, reject_reason IS NULL AS accepted FROM judged
),
per_txn AS (
    SELECT
        txn_id,
        min(seq) FILTER (WHERE action = 'delete') AS first_delete,
        max(seq) FILTER (WHERE action = 'update') AS last_update
    FROM validated
    WHERE accepted
    GROUP BY txn_id
)
SELECT
    v.seq,
    v.txn_id,
    v.action,
    CASE
        WHEN NOT v.accepted THEN 'rejected'
        WHEN v.txn_id NOT IN (SELECT txn_id FROM ledger) THEN 'unknown_id'
        WHEN p.first_delete < v.seq THEN 'deleted'
        WHEN v.action = 'delete' THEN 'applied'
        WHEN p.first_delete IS NULL AND p.last_update <= v.seq THEN 'applied'
        ELSE 'superseded'
    END AS outcome
FROM validated v
LEFT JOIN per_txn p ON p.txn_id = v.txn_id
