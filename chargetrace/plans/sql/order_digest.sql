-- Uses: memo_lines
SELECT owner_id, order_id, order_date, (coalesce(sum(item_total), 0)::BIGINT * -0.001)::DECIMAL(18, 3) AS order_total,
    format('({}) {}; {}', count(*), string_agg(amount_text, '; ' ORDER BY line_id),
        string_agg(left(coalesce(title, ''), 50) || '...', '; ' ORDER BY line_id)) AS memo
FROM memo_lines
GROUP BY ALL
