-- Uses: fetched
WITH newest AS (
    SELECT owner_id, txn_id, txn_date, amount, payee_name, account_name, category_name, memo, approved, flag_color,
        response_id
    FROM fetched
    QUALIFY row_number() OVER (PARTITION BY owner_id, txn_id ORDER BY fetched_at DESC, response_id DESC) = 1
), loaded AS (
    SELECT owner_id, txn_id, txn_date, amount, payee_name, account_name, category_name, memo, approved, flag_color
    FROM ledger_txns
), unchanged AS (
    SELECT * EXCLUDE (response_id) FROM newest INTERSECT SELECT * FROM loaded
)
SELECT n.*,
    CASE WHEN l.txn_id IS NULL THEN 'inserted' WHEN u.txn_id IS NULL THEN 'updated' ELSE 'kept' END AS merge_action
FROM newest n LEFT JOIN loaded l USING (owner_id, txn_id) LEFT JOIN unchanged u USING (owner_id, txn_id)
UNION ALL
SELECT *, NULL, 'kept' FROM loaded ANTI JOIN newest USING (owner_id, txn_id)
