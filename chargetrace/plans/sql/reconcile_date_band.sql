-- Uses: pending, shipments, band_links, memo_bracketed
SELECT c.owner_id, txn_id, c.txn_date, c.amount, shipment_id, l.order_id, m.memo,
    if(m.memo IS NULL, 'red', NULL) AS flag_color, NULL::VARCHAR AS category_id, NULL::VARCHAR AS category_name,
    count(shipment_id) OVER (PARTITION BY txn_id) AS match_count
FROM pending c
LEFT JOIN band_links l USING (txn_id)
LEFT JOIN memo_bracketed m ON m.owner_id = l.owner_id AND m.order_id = l.order_id AND m.order_date = l.order_date
WHERE c.txn_date >= (SELECT min(order_date) - 10 FROM shipments s WHERE s.owner_id = c.owner_id)
