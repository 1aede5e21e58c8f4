-- The records of item and order reports, with their cells by name.
-- Uses: csv_cells, csv_headers, file_kinds
WITH named AS (
    SELECT file_id, owner_id, modified_at, file_kind, record_no, count(*) <> min(width) OR bool_or(is_open) AS broken,
        map_from_entries(list((name, content)) FILTER (name IS NOT NULL)) AS cell
    FROM csv_cells
    JOIN file_kinds USING (file_id)
    LEFT JOIN (SELECT file_id, name, min(column_no) AS column_no FROM csv_headers GROUP BY ALL)
        USING (file_id, column_no)
    WHERE record_no > 0 AND file_kind IN ('items', 'orders')
    GROUP BY ALL
)
SELECT * EXCLUDE (cell), cell['order_date'] AS order_date, cell['order_id'] AS order_id, cell['title'] AS title,
    cell['category'] AS category, cell['quantity'] AS quantity, cell['item_subtotal'] AS item_subtotal,
    cell['item_subtotal_tax'] AS item_subtotal_tax, cell['item_total'] AS item_total,
    cell['shipment_date'] AS shipment_date, cell['subtotal'] AS subtotal, cell['shipping_charge'] AS shipping_charge,
    cell['total_promotions'] AS total_promotions, cell['tax_charged'] AS tax_charged,
    cell['total_charged'] AS total_charged
FROM named
