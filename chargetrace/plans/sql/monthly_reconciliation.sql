-- Uses: shop, shipments
WITH both_sides AS (
    SELECT owner_id, order_date AS day, shipment_id, total_charged FROM shipments WHERE order_date IS NOT NULL
    UNION ALL BY NAME
    SELECT owner_id, txn_date AS day, txn_id, amount FROM shop WHERE transfer_transaction_id IS NULL
), months AS (
    SELECT owner_id, date_trunc('month', day)::DATE AS month_start, count(shipment_id) AS shipment_count,
        count(txn_id) AS txn_count, coalesce(sum(total_charged), 0)::BIGINT AS reported_total,
        coalesce(sum(amount), 0)::BIGINT AS ledger_total
    FROM both_sides
    GROUP BY ALL
)
SELECT *, ledger_total - reported_total AS difference,
    (sum(difference) OVER (PARTITION BY owner_id ORDER BY month_start))::BIGINT AS running_difference
FROM months
