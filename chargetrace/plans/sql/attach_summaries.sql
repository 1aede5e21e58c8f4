-- Uses: shipments, memo_list
SELECT owner_id, total_charged AS amount, shipment_id, order_id, order_date, memo AS order_memo
FROM shipments JOIN memo_list USING (owner_id, order_id, order_date)
