-- Uses: memo_outcomes, apply_ledger_edits
WITH fields AS (
    SELECT owner_id, txn_id, edited.approved, unnest(['memo', 'flag_color']) AS field_name,
        unnest([base.memo, base.flag_color]) AS base_value, unnest([job.memo, job.flag_color]) AS job_value,
        unnest([edited.memo, edited.flag_color]) AS current_value
    FROM memo_outcomes job
    JOIN ledger_txns base USING (owner_id, txn_id)
    JOIN apply_ledger_edits edited USING (owner_id, txn_id)
    WHERE outcome <> 'held'
)
SELECT * EXCLUDE (approved),
    CASE WHEN current_value IS NOT DISTINCT FROM job_value THEN 'up_to_date' WHEN approved THEN 'approved'
        WHEN current_value IS DISTINCT FROM base_value THEN 'conflict' ELSE 'send' END AS resolution,
    if(resolution = 'send', job_value, current_value) AS final_value
FROM fields
