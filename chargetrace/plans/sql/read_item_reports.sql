-- Uses: report_records
SELECT file_id, record_no, owner_id, order_date, order_id, title, item_total
FROM report_records
WHERE file_kind = 'items' AND NOT broken
