-- Uses: file_kinds, read_item_reports, newest_fetch
WITH newest AS (
    SELECT owner_id, arg_max(file_id, (modified_at, file_id)) AS file_id
    FROM file_kinds
    WHERE file_kind = 'items' AND regexp_matches(file_name, '^\d\d-\w{3}-\d{4}_to_\d\d-\w{3}-\d{4}')
    GROUP BY ALL
), pool AS (
    SELECT owner_id, record_no AS id, item_total AS price
    FROM read_item_reports JOIN newest USING (owner_id, file_id)
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY order_date DESC NULLS LAST, record_no) <= 30
), sets AS (
    SELECT owner_id, [id] AS ids, price AS amount FROM pool
    UNION ALL
    SELECT owner_id, [a.id, b.id], a.price + b.price FROM pool a JOIN pool b USING (owner_id) WHERE a.id < b.id
    UNION ALL
    SELECT owner_id, [a.id, b.id, c.id], a.price + b.price + c.price
    FROM pool a JOIN pool b USING (owner_id) JOIN pool c USING (owner_id)
    WHERE a.id < b.id AND b.id < c.id
)
SELECT owner_id, txn_id, amount, file_id, array_to_string(ids, ',') AS record_nos,
    coalesce(len(ids), 0)::INT AS line_count
FROM newest_fetch JOIN newest USING (owner_id) LEFT JOIN sets USING (owner_id, amount)
WHERE NOT approved AND account_name = 'SHOP Card' AND NOT contains(coalesce(payee_name, ''), 'Transfer')
    AND txn_date >= fetched_at::DATE - 40
