-- Uses: fetched
SELECT owner_id, txn_id, txn_date, amount, approved, memo, count(*) OVER seen AS response_count,
    min(fetched_at) OVER seen AS first_seen_at, max(fetched_at) OVER seen AS last_seen_at,
    min(fetched_at) FILTER (approved) OVER seen AS first_approved_at
FROM fetched
WINDOW seen AS (PARTITION BY owner_id, txn_id)
QUALIFY row_number() OVER (seen ORDER BY fetched_at DESC, response_id DESC) = 1
