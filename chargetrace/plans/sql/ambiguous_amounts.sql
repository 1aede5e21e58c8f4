-- Uses: pending, shipments
SELECT c.owner_id, amount, count(DISTINCT txn_id) AS charge_count, count(DISTINCT shipment_id) AS shipment_count,
    count(*) AS pair_count, count(DISTINCT order_id) AS order_count, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM pending c JOIN shipments s ON c.owner_id = s.owner_id AND amount = total_charged
GROUP BY ALL
HAVING charge_count > 1 OR shipment_count > 1
