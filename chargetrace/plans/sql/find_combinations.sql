-- A set of four or five lines is its first two and a later set of two or three.
-- Uses: small_sets, lines
WITH found AS (
    SELECT ids FROM small_sets WHERE amount = -105990
    UNION ALL
    SELECT a.ids || b.ids
    FROM small_sets a JOIN small_sets b ON a.owner_id = b.owner_id AND b.amount = -105990 - a.amount
    WHERE len(a.ids) = 2 AND len(b.ids) >= 2 AND a.ids[2] < b.ids[1]
)
SELECT owner_id, array_to_string(ids, ',') AS line_ids, len(ids)::INT AS line_count, line_id, order_date, title,
    item_total
FROM (SELECT ids, unnest(ids) AS line_id FROM found) JOIN lines USING (line_id)
