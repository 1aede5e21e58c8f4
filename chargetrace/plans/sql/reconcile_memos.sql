-- Uses: pending, attach_summaries
SELECT owner_id, txn_id, txn_date, amount, shipment_id, order_id, coalesce(order_memo, 'No match found') AS memo,
    if(shipment_id IS NULL, 'red', NULL) AS flag_color,
    count(shipment_id) OVER (PARTITION BY owner_id, txn_id) AS match_count
FROM pending c LEFT JOIN attach_summaries USING (owner_id, amount)
WHERE txn_date >= (SELECT min(order_date) - 7 FROM attach_summaries s WHERE s.owner_id = c.owner_id)
