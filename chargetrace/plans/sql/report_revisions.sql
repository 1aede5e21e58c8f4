-- Uses: read_item_reports
WITH versions AS (
    SELECT owner_id, order_id, file_id,
        lag(file_id) OVER (PARTITION BY owner_id, order_id ORDER BY modified_at, file_id) AS previous_file_id
    FROM (SELECT DISTINCT file_id, order_id FROM read_item_reports) JOIN report_files USING (file_id)
    WHERE order_id IS NOT NULL
    QUALIFY previous_file_id IS NOT NULL
), gains AS (
    SELECT v.*, title, item_total, sum(if(r.file_id = v.file_id, 1, -1)) AS gained
    FROM versions v JOIN read_item_reports r USING (owner_id, order_id)
    WHERE r.file_id IN (v.file_id, previous_file_id)
    GROUP BY ALL
)
SELECT owner_id, order_id, file_id, previous_file_id, sum(greatest(gained, 0))::BIGINT AS lines_added,
    sum(greatest(-gained, 0))::BIGINT AS lines_removed, coalesce(sum(gained * item_total), 0)::BIGINT AS total_change
FROM gains
GROUP BY ALL
HAVING lines_added + lines_removed > 0
