-- Uses: pending, shipments
SELECT owner_id, txn_id, c.category_name AS old_category, NULL::VARCHAR AS category_id, NULL::VARCHAR AS category_name
FROM pending c
WHERE txn_date >= (SELECT min(order_date) - 10 FROM shipments s WHERE s.owner_id = c.owner_id)
