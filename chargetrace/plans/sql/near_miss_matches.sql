-- Uses: pending, shipments
SELECT owner_id, txn_id, amount, shipment_id, order_id, amount - total_charged AS difference,
    (txn_date - order_date)::INT AS lag_days, count(*) OVER charge AS candidate_count
FROM pending JOIN shipments USING (owner_id)
WHERE abs(txn_date - order_date) <= 5 AND abs(amount - total_charged) <= 100
WINDOW charge AS (PARTITION BY txn_id)
QUALIFY row_number() OVER (charge ORDER BY abs(difference), abs(lag_days), shipment_id) = 1 AND difference <> 0
