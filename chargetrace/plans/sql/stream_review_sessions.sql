-- Uses: valid_edits
WITH marked AS (
    SELECT *, coalesce(edited_at > lag(edited_at) OVER in_order + INTERVAL 300 SECONDS, true) AS starts
    FROM valid_edits
    WINDOW in_order AS (PARTITION BY owner_id ORDER BY edited_at, edit_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY owner_id ORDER BY edited_at, edit_id) AS session_no
    FROM marked
)
SELECT owner_id, min(edited_at) AS started_at, max(edited_at) AS ended_at, count(*) AS edit_count,
    count(DISTINCT txn_id) AS txn_count, count(*) FILTER (field_name = 'approved' AND new_value = 'true') AS approvals,
    count(*) FILTER (field_name = 'memo') AS memo_edits
FROM numbered
GROUP BY owner_id, session_no
