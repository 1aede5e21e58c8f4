-- Uses: memo_lines
SELECT owner_id, order_id, order_date, count(*) OVER whole AS item_count,
    coalesce(sum(l.item_total) OVER whole, 0)::BIGINT AS item_total,
    (row_number() OVER (whole ORDER BY line_id))::INT AS item_no, short_title, l.item_total AS amount
FROM memo_lines l
WINDOW whole AS (PARTITION BY owner_id, order_id, order_date)
