-- Uses: band_links
WITH RECURSIVE reach AS (
    SELECT txn_id, shipment_id FROM band_links
    UNION
    SELECT r.txn_id, onward.shipment_id
    FROM reach r JOIN band_links back USING (shipment_id) JOIN band_links onward ON onward.txn_id = back.txn_id
), cases AS (
    SELECT txn_id, min(shipment_id) AS case_id, count(*) AS shipment_count FROM reach GROUP BY ALL
)
SELECT owner_id, txn_id, amount, case_id, count(*) OVER whole AS charge_count, shipment_count,
    min(txn_date) OVER whole AS first_date, max(txn_date) OVER whole AS last_date
FROM cases JOIN ledger_txns USING (txn_id)
WINDOW whole AS (PARTITION BY case_id)
