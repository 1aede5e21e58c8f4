-- Uses: lines, shipments
WITH cells AS (
    SELECT 'item_report' AS source_table, line_id AS row_id, r.owner_id,
        unnest(['order_id', 'order_date', 'title', 'item_total']) AS column_name,
        unnest([r.order_id, r.order_date, r.title, r.item_total]) AS raw_value,
        unnest([false, t.order_date IS NULL, false, t.item_total IS NULL]) AS unreadable
    FROM item_report r JOIN lines t USING (line_id)
    UNION ALL
    SELECT 'order_report', shipment_id, r.owner_id,
        unnest(['order_id', 'order_date', 'shipping_charge', 'total_promotions', 'total_charged']),
        unnest([r.order_id, r.order_date, r.shipping_charge, r.total_promotions, r.total_charged]),
        unnest([false, t.order_date IS NULL, t.shipping_charge IS NULL, t.total_promotions IS NULL,
            t.total_charged IS NULL])
    FROM order_report r JOIN shipments t USING (shipment_id)
)
SELECT source_table, row_id, column_name, owner_id,
    if(trim(coalesce(raw_value, ''), ' ') = '', 'missing', 'unreadable') AS reason, raw_value
FROM cells
WHERE unreadable OR reason = 'missing'
