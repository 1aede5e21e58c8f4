-- Uses: pending, band_links
SELECT owner_id, txn_id, amount, loaded_at + INTERVAL 7 DAYS AS due_at,
    if(resolved_at IS NULL, 'open', 'resolved') AS alert_state, resolved_at
FROM pending
LEFT JOIN (SELECT txn_id, min(shipment_loaded_at) AS resolved_at FROM band_links GROUP BY ALL) USING (txn_id)
WHERE (resolved_at IS NULL OR resolved_at > due_at)
    AND due_at < greatest((SELECT max(loaded_at) FROM ledger_txns), (SELECT max(loaded_at) FROM order_report))
