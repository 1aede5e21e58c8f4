-- Uses: memo_lines
SELECT owner_id, order_id, order_date, count(*) AS item_count, format('({}) {}; {}', count(*),
    string_agg(amount_text, '; ' ORDER BY line_id), string_agg(short_title, '; ' ORDER BY line_id)) AS memo
FROM memo_lines
GROUP BY ALL
