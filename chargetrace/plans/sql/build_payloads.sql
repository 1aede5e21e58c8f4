-- Uses: split_patches
WITH batched AS (
    SELECT *, ((row_number() OVER (PARTITION BY owner_id ORDER BY txn_id) - 1) // 1000 + 1)::INT AS batch_no,
        {'id': txn_id, 'memo': memo, 'subtransactions': splits, 'flag_color': flag_color} AS patch
    FROM split_patches
)
SELECT owner_id, batch_no, count(*) AS txn_count, sum(len(splits))::BIGINT AS split_count, min(txn_id) AS first_txn_id,
    max(txn_id) AS last_txn_id, to_json({'transactions': list(patch ORDER BY txn_id)})::VARCHAR AS payload
FROM batched
GROUP BY ALL
