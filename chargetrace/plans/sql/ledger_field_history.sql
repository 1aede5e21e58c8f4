-- Uses: valid_edits
WITH known AS (
    SELECT * FROM valid_edits JOIN ledger_txns USING (owner_id, txn_id)
), steps AS (
    SELECT owner_id, txn_id, field_name, new_value AS field_value, edited_at AS valid_from, edit_id FROM known
    UNION
    SELECT owner_id, txn_id, field_name,
        CASE field_name WHEN 'memo' THEN memo WHEN 'flag_color' THEN flag_color WHEN 'category_name' THEN category_name
            ELSE approved::VARCHAR END, NULL, NULL
    FROM known
), versions AS (
    SELECT * FROM steps
    WINDOW in_order AS (PARTITION BY txn_id, field_name ORDER BY valid_from NULLS FIRST, edit_id)
    QUALIFY edit_id IS NULL OR field_value IS DISTINCT FROM lag(field_value) OVER in_order
)
SELECT owner_id, txn_id, field_name, (row_number() OVER in_order - 1)::INT AS version_no, field_value, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY txn_id, field_name ORDER BY valid_from NULLS FIRST, edit_id)
