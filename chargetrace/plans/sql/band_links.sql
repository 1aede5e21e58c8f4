-- Every pair of a pending charge and a shipment of its amount ordered within five days.
-- Uses: pending, shipments
SELECT c.owner_id, txn_id, txn_date, amount, shipment_id, order_id, order_date,
    (txn_date - order_date)::INT AS lag_days, c.loaded_at AS charge_loaded_at, s.loaded_at AS shipment_loaded_at
FROM pending c
JOIN shipments s ON c.owner_id = s.owner_id AND amount = total_charged AND abs(txn_date - order_date) <= 5
