-- Uses: valid_edits
SELECT DISTINCT e.*,
    CASE WHEN field_name NOT IN ('memo', 'flag_color', 'category_name', 'approved') THEN 'unknown_field'
        WHEN edit_id NOT IN (SELECT edit_id FROM valid_edits) THEN 'bad_value'
        ELSE 'unknown_transaction' END AS reason
FROM ledger_edits e
WHERE edit_id NOT IN (SELECT edit_id FROM valid_edits JOIN ledger_txns USING (owner_id, txn_id))
