-- Uses: shipments
WITH summed AS (
    SELECT owner_id, order_id, count(*) AS shipment_count, coalesce(sum(total_charged), 0)::BIGINT AS total_charged,
        coalesce(sum(total_promotions), 0)::BIGINT AS total_promotions,
        coalesce(sum(shipping_charge), 0)::BIGINT AS shipping_charge
    FROM shipments
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    if(total_promotions < 0 OR shipping_charge < 0, nullif(shipping_charge - total_promotions, 0), NULL) AS adjustment
FROM summed
