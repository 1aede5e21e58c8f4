-- Uses: shop, pending, shipments, band_links
WITH open_shipments AS (
    SELECT * FROM shipments s
    WHERE order_id IS NOT NULL AND total_charged < 0 AND NOT EXISTS (
        FROM shop t WHERE t.owner_id = s.owner_id AND amount = total_charged AND abs(txn_date - order_date) <= 5)
), near AS (
    SELECT owner_id, txn_id, amount, shipment_id, order_id, total_charged
    FROM pending JOIN open_shipments USING (owner_id)
    WHERE abs(txn_date - order_date) <= 5 AND txn_id NOT IN (SELECT txn_id FROM band_links)
)
SELECT a.owner_id, txn_id, a.amount, a.shipment_id AS first_shipment_id, b.shipment_id AS second_shipment_id,
    a.total_charged AS first_total, b.total_charged AS second_total, count(*) OVER (PARTITION BY txn_id) AS pair_count
FROM near a JOIN near b USING (txn_id)
WHERE a.shipment_id < b.shipment_id AND a.order_id <> b.order_id AND b.total_charged = a.amount - a.total_charged
