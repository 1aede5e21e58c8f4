-- Uses: shop, shipments
WITH marked AS (
    SELECT *, txn_date - (dense_rank() OVER (PARTITION BY owner_id, amount ORDER BY txn_date))::INT AS burst
    FROM shop
    WHERE amount < 0 AND transfer_transaction_id IS NULL
), bursts AS (
    SELECT owner_id, amount, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS charge_count,
        min(txn_id) AS first_txn_id
    FROM marked
    GROUP BY owner_id, amount, burst
    HAVING count(*) >= 2
)
SELECT b.*, count(shipment_id) AS shipment_count, greatest(min(charge_count) - count(shipment_id), 0) AS excess_count
FROM bursts b
LEFT JOIN shipments s
    ON s.owner_id = b.owner_id AND total_charged = amount AND order_date BETWEEN first_date - 5 AND last_date + 5
GROUP BY ALL
