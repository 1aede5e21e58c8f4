-- Uses: split_patches
WITH compared AS (
    SELECT t.owner_id, txn_id, t.memo AS old_memo, p.memo AS new_memo, t.flag_color AS old_flag,
        p.flag_color AS new_flag, coalesce(subtransactions, []) AS old_splits, splits AS new_splits
    FROM split_patches p JOIN ledger_txns t USING (txn_id)
)
SELECT * EXCLUDE (old_splits, new_splits), len(old_splits)::INT AS old_split_count,
    len(new_splits)::INT AS new_split_count,
    (trim(coalesce(old_memo, ''), ' ') <> '' AND old_memo IS DISTINCT FROM new_memo)
        OR (len(old_splits) > 0 AND old_splits IS DISTINCT FROM new_splits) AS loses_input
FROM compared
WHERE old_memo IS DISTINCT FROM new_memo OR old_flag IS DISTINCT FROM new_flag OR old_splits IS DISTINCT FROM new_splits
