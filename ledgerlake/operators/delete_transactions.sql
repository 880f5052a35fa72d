-- Ledger rows not named by any delete request.
SELECT * FROM ledger
WHERE txn_id NOT IN (SELECT txn_id FROM ledger_edits WHERE action = 'delete')
