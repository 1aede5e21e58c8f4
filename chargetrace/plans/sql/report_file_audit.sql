-- Uses: file_kinds, report_records
WITH counted AS (
    SELECT file_id, count(record_no) AS record_count, count(*) FILTER (broken) AS broken_count,
        count(*) FILTER (NOT broken AND (order_id IS NULL OR order_date IS NULL
            OR if(f.file_kind = 'items', item_total, total_charged) IS NULL)) AS unreadable_count
    FROM file_kinds f LEFT JOIN report_records USING (file_id)
    WHERE f.file_kind IN ('items', 'orders')
    GROUP BY ALL
)
SELECT file_id, owner_id, file_kind, record_count, broken_count, unreadable_count,
    (SELECT min(o.file_id) FROM report_files o
        WHERE o.owner_id = f.owner_id AND o.csv_text = f.csv_text AND o.file_id < f.file_id) AS copy_of
FROM file_kinds f LEFT JOIN counted USING (file_id)
