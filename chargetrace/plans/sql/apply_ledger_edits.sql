-- Uses: valid_edits
WITH latest AS (
    SELECT *, count(*) OVER whole AS edit_count, max(edited_at) OVER whole AS last_edited_at
    FROM valid_edits
    WINDOW whole AS (PARTITION BY owner_id, txn_id)
    QUALIFY row_number() OVER (PARTITION BY owner_id, txn_id, field_name ORDER BY edited_at DESC, edit_id DESC) = 1
), patches AS (
    SELECT owner_id, txn_id, edit_count, last_edited_at, map_from_entries(list((field_name, new_value))) AS patch
    FROM latest
    GROUP BY ALL
)
SELECT owner_id, txn_id, amount,
    if(map_contains(patch, 'memo'), patch['memo'], memo) AS memo,
    if(map_contains(patch, 'flag_color'), patch['flag_color'], flag_color) AS flag_color,
    if(map_contains(patch, 'category_name'), patch['category_name'], category_name) AS category_name,
    coalesce(patch['approved'] = 'true', approved) AS approved, coalesce(edit_count, 0) AS edit_count, last_edited_at
FROM ledger_txns LEFT JOIN patches USING (owner_id, txn_id)
