-- Uses: recent_charges, charge_sets, lines
SELECT c.owner_id, txn_id, c.amount, line_ids, coalesce(line_count, 0) AS line_count, line_id, order_date, title,
    item_total
FROM recent_charges c
LEFT JOIN (SELECT txn_id, line_ids, line_count, unnest(ids) AS line_id FROM charge_sets) USING (txn_id)
LEFT JOIN lines USING (line_id)
