-- Uses: band_links
SELECT owner_id, txn_id, shipment_id, order_id, amount, lag_days,
    greatest(charge_loaded_at, shipment_loaded_at) AS matched_at
FROM band_links
