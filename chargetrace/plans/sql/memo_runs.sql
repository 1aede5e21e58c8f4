-- Uses: responses, file_kinds
SELECT r.owner_id, response_id, fetched_at,
    arg_max(file_id, (modified_at, file_id)) FILTER (file_kind = 'items') AS item_file_id,
    arg_max(file_id, (modified_at, file_id)) FILTER (file_kind = 'orders') AS order_file_id
FROM responses r LEFT JOIN file_kinds f ON r.owner_id = f.owner_id AND modified_at <= fetched_at
WHERE outcome = 'good'
GROUP BY ALL
