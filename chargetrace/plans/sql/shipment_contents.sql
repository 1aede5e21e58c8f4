-- Uses: lines, shipments
WITH parcels AS (
    SELECT owner_id, shipment_id, order_id, total_charged - shipping_charge + total_promotions AS goods_total
    FROM shipments
    WHERE order_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY owner_id, order_id) >= 2
), pool AS (
    SELECT shipment_id, goods_total AS goods, line_id AS id, item_total AS price
    FROM parcels JOIN lines USING (owner_id, order_id)
), found AS (
    SELECT shipment_id, [id] AS ids FROM pool WHERE price = goods
    UNION ALL
    SELECT shipment_id, [a.id, b.id]
    FROM pool a JOIN pool b USING (shipment_id)
    WHERE a.id < b.id AND b.price = a.goods - a.price
    UNION ALL
    SELECT shipment_id, [a.id, b.id, c.id]
    FROM pool a JOIN pool b USING (shipment_id) JOIN pool c USING (shipment_id)
    WHERE a.id < b.id AND b.id < c.id AND c.price = a.goods - a.price - b.price
)
SELECT parcels.*, count(ids) AS combination_count, if(count(ids) = 1, min(array_to_string(ids, ',')), NULL) AS line_ids
FROM parcels LEFT JOIN found USING (shipment_id)
GROUP BY ALL
