-- Uses: lines, shipments
WITH both_reports AS (
    SELECT owner_id, order_id, line_id, item_total, item_total IS NULL AS faulty FROM lines
    UNION ALL BY NAME
    SELECT owner_id, order_id, shipment_id, total_charged, shipping_charge, total_promotions,
        total_charged + shipping_charge + total_promotions IS NULL AS faulty
    FROM shipments
), summed AS (
    SELECT owner_id, order_id, count(line_id) AS line_count, count(shipment_id) AS shipment_count,
        coalesce(sum(item_total), 0)::BIGINT AS item_total,
        (coalesce(sum(shipping_charge), 0) - coalesce(sum(total_promotions), 0))::BIGINT AS fees,
        coalesce(sum(total_charged), 0)::BIGINT AS total_charged, bool_or(faulty) AS faulty
    FROM both_reports
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (faulty), total_charged - item_total - fees AS difference,
    CASE WHEN shipment_count = 0 THEN 'no_shipments' WHEN line_count = 0 THEN 'no_lines' WHEN faulty THEN 'unreadable'
        WHEN difference <> 0 THEN 'unbalanced' ELSE 'balanced' END AS verdict
FROM summed
