-- Uses: append_adjustments
WITH entries AS (
    SELECT owner_id, order_id, item_total, coalesce(title, '') AS title, count(*) OVER whole AS n,
        coalesce(sum(item_total) OVER whole, 0)::BIGINT AS order_total,
        row_number() OVER (whole ORDER BY is_adjustment, line_id) AS entry_no
    FROM append_adjustments
    WINDOW whole AS (PARTITION BY owner_id, order_id)
)
SELECT owner_id, order_id, order_total, if(n > 1, format('({} items)', n), title) AS memo,
    if(n > 1, entry_no, 0)::INT AS split_no, if(n > 1, item_total, NULL) AS split_amount,
    if(n > 1, title, NULL) AS split_memo
FROM entries
