-- Every file with its kind and the width of its header.
-- Uses: csv_headers
SELECT report_files.*, len(names) AS width,
    CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
        WHEN names IS NULL THEN 'empty'
        WHEN names @> ['order_date', 'order_id', 'title', 'item_total'] THEN 'items'
        WHEN names @> ['order_date', 'order_id', 'shipping_charge', 'total_promotions', 'total_charged'] THEN 'orders'
        ELSE 'unknown_header' END AS file_kind
FROM report_files LEFT JOIN (SELECT file_id, list(name) AS names FROM csv_headers GROUP BY ALL) USING (file_id)
