-- Uses: shipments, memo_bracketed
SELECT owner_id, shipment_id, order_id, order_date, total_charged AS amount, memo
FROM shipments LEFT JOIN memo_bracketed USING (owner_id, order_id, order_date)
