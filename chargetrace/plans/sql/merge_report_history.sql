-- Uses: read_item_reports
SELECT owner_id, order_id, (row_number() OVER (PARTITION BY file_id, order_id ORDER BY record_no))::INT AS line_no,
    file_id, record_no, order_date, title, item_total, count(DISTINCT file_id) OVER whole AS file_count
FROM read_item_reports JOIN report_files USING (file_id, owner_id)
WHERE order_id IS NOT NULL
WINDOW whole AS (PARTITION BY owner_id, order_id)
QUALIFY rank() OVER (whole ORDER BY modified_at DESC, file_id DESC) = 1
