-- Uses: pending, shipments
SELECT c.owner_id, txn_id, amount, shipment_id, order_id, count(shipment_id) OVER (PARTITION BY txn_id) AS match_count
FROM pending c LEFT JOIN shipments s ON c.owner_id = s.owner_id AND amount = total_charged
