-- Uses: read_order_reports
SELECT owner_id, order_id, file_id, modified_at, min(order_date) AS order_date, count(*) AS shipment_count,
    coalesce(sum(total_charged), 0)::BIGINT AS total_charged, min(modified_at) OVER whole AS first_seen_at
FROM read_order_reports JOIN report_files USING (file_id, owner_id)
WHERE order_id IS NOT NULL
GROUP BY owner_id, order_id, file_id, modified_at
WINDOW whole AS (PARTITION BY owner_id, order_id)
QUALIFY row_number() OVER (whole ORDER BY modified_at DESC, file_id DESC) = 1
