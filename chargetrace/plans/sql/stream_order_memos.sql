-- Uses: lines, memo_list
SELECT memo_list.*, count(DISTINCT loaded_at) AS load_count, max(loaded_at) AS last_loaded_at
FROM memo_list JOIN lines USING (owner_id, order_id, order_date)
GROUP BY ALL
