-- Uses: shop, shipments, order_totals
SELECT s.owner_id, shipment_id, s.order_id, order_date, s.total_charged,
    CASE
        WHEN EXISTS (FROM ledger_txns t WHERE t.owner_id = s.owner_id AND amount = s.total_charged
            AND abs(txn_date - order_date) <= 5) THEN 'other_account'
        WHEN EXISTS (FROM shop t WHERE t.owner_id = s.owner_id AND amount = o.total_charged
            AND abs(txn_date - order_date) <= 5) THEN 'whole_order'
        WHEN EXISTS (FROM shop t WHERE t.owner_id = s.owner_id AND amount = s.total_charged) THEN 'other_date'
        ELSE 'not_charged'
    END AS likely_cause
FROM shipments s LEFT JOIN order_totals o USING (owner_id, order_id)
WHERE order_date IS NOT NULL AND s.total_charged <> 0 AND NOT EXISTS (
    FROM shop t WHERE t.owner_id = s.owner_id AND amount = s.total_charged AND abs(txn_date - order_date) <= 5)
