-- Every set of one to three lines of each owner's pool.
-- Uses: recent_items
WITH pool AS (SELECT owner_id, line_id AS id, item_total AS price FROM recent_items WHERE item_total IS NOT NULL)
SELECT owner_id, [id] AS ids, price AS amount FROM pool
UNION ALL
SELECT owner_id, [a.id, b.id], a.price + b.price FROM pool a JOIN pool b USING (owner_id) WHERE a.id < b.id
UNION ALL
SELECT owner_id, [a.id, b.id, c.id], a.price + b.price + c.price
FROM pool a JOIN pool b USING (owner_id) JOIN pool c USING (owner_id)
WHERE a.id < b.id AND b.id < c.id
