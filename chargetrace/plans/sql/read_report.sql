-- Uses: raw_records
SELECT (dense_rank() OVER (PARTITION BY owner_id ORDER BY modified_at, file_id) - 1) * 4294967296 + record_no AS line_id,
    owner_id, order_date, order_id, title, category, quantity, item_subtotal, item_subtotal_tax, item_total,
    modified_at AS loaded_at
FROM raw_records
WHERE NOT broken AND file_kind = 'items'
QUALIFY order_id IS NULL OR rank() OVER (PARTITION BY owner_id, order_id ORDER BY modified_at DESC, file_id DESC) = 1
