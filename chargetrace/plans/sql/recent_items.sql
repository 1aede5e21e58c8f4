-- Uses: lines
SELECT owner_id,
    (row_number() OVER (PARTITION BY owner_id ORDER BY order_date DESC NULLS LAST, line_id))::INT AS pool_no,
    line_id, order_id, order_date, title, item_total, coalesce(order_date > DATE '2021-06-23', false) AS in_lookback
FROM lines
QUALIFY pool_no <= 30
