-- Uses: memo_lines
SELECT owner_id, order_id, order_date, count(*) AS item_count,
    string_agg(coalesce(nullif(trim(total_text, ' '), ''), 'NA'), '; ' ORDER BY line_id) AS amounts,
    string_agg(short_title, '; ' ORDER BY line_id) AS titles
FROM memo_lines
GROUP BY ALL
