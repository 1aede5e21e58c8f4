-- Uses: memo_lines
WITH quoted AS (
    SELECT *, if(contains(short_title, '''') AND NOT contains(short_title, '"'), '"', '''') AS mark,
        mark || short_title.replace('\', '\\').replace(mark, '\' || mark)
            .replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r') || mark AS listed
    FROM memo_lines
)
SELECT owner_id, order_id, order_date, count(*) AS item_count, coalesce(sum(item_total), 0)::BIGINT AS item_total,
    if(count(*) = 1, min(short_title), format('({}): [{}] -- [{}]', count(*),
        string_agg(amount_text, ', ' ORDER BY line_id), string_agg(listed, ', ' ORDER BY line_id))) AS memo
FROM quoted
GROUP BY owner_id, order_id, order_date
