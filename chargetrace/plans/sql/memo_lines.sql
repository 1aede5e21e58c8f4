-- The lines of dated orders, with title and amount as memos show them.
-- Uses: lines
SELECT *, left(coalesce(title, ''), 35) || '...' AS short_title,
    coalesce(regexp_replace(rtrim((item_total * -0.001)::VARCHAR, '0'), '\.$', '.0'), 'nan') AS amount_text
FROM lines
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
