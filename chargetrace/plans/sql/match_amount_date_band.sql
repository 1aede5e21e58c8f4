-- Uses: pending, band_links
SELECT c.owner_id, txn_id, c.amount, shipment_id, order_id, count(shipment_id) OVER (PARTITION BY txn_id) AS match_count
FROM pending c LEFT JOIN band_links USING (txn_id)
