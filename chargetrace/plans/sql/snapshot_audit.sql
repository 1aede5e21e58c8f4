-- Uses: file_kinds, report_records
WITH summaries AS (
    SELECT f.owner_id, f.file_kind AS report_kind, file_id, file_name, f.modified_at, sha256(csv_text) AS digest,
        count(record_no) FILTER (NOT broken) AS record_count, max(order_date) FILTER (NOT broken) AS last_order_date,
        arg_max(broken, record_no) IS TRUE AS cut_off
    FROM file_kinds f LEFT JOIN report_records USING (file_id)
    WHERE f.file_kind IN ('items', 'orders')
    GROUP BY ALL
)
SELECT owner_id, report_kind, file_id, file_name, modified_at, record_count, last_order_date,
    CASE WHEN last_order_date IS DISTINCT FROM max(last_order_date) OVER kind THEN 'stale'
        WHEN cut_off THEN 'cut_off'
        WHEN count(DISTINCT digest) OVER (PARTITION BY owner_id, report_kind, modified_at) > 1 THEN 'tied'
        ELSE 'sound' END AS verdict,
    nullif(first(file_id) OVER (kind ORDER BY last_order_date DESC NULLS LAST, cut_off, modified_at DESC, file_id DESC),
        file_id) AS better_file_id
FROM summaries
WINDOW kind AS (PARTITION BY owner_id, report_kind)
QUALIFY row_number() OVER (kind ORDER BY modified_at DESC, file_id DESC) = 1
