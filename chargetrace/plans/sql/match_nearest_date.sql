-- Uses: pending, shipments, memo_list
SELECT c.owner_id, txn_id, amount, count(shipment_id) OVER charge AS candidate_count, shipment_id, s.order_id,
    (txn_date - s.order_date)::INT AS lag_days, m.memo
FROM pending c
LEFT JOIN shipments s ON c.owner_id = s.owner_id AND amount = total_charged AND s.order_date IS NOT NULL
LEFT JOIN memo_list m ON m.owner_id = s.owner_id AND m.order_id = s.order_id AND m.order_date = s.order_date
WINDOW charge AS (PARTITION BY txn_id)
QUALIFY row_number() OVER (charge ORDER BY abs(lag_days), s.order_date, shipment_id) = 1
