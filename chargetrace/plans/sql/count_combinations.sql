-- Uses: lines
WITH prices AS (
    SELECT owner_id, item_total AS price, count(*)::HUGEINT AS n FROM lines WHERE item_total IS NOT NULL GROUP BY ALL
), found AS (
    SELECT owner_id, 0 AS size, count(item_total) AS sets FROM lines GROUP BY ALL
    UNION ALL
    SELECT owner_id, 1, n FROM prices WHERE price = -105990
    UNION ALL
    SELECT a.owner_id, 2, if(a.price = b.price, a.n * (a.n - 1) // 2, a.n * b.n)
    FROM prices a JOIN prices b ON a.owner_id = b.owner_id AND b.price = -105990 - a.price AND a.price <= b.price
    UNION ALL
    SELECT a.owner_id, 3,
        CASE WHEN a.price = c.price THEN a.n * (a.n - 1) * (a.n - 2) // 6
            WHEN a.price = b.price THEN a.n * (a.n - 1) // 2 * c.n
            WHEN b.price = c.price THEN b.n * (b.n - 1) // 2 * a.n
            ELSE a.n * b.n * c.n END
    FROM prices a
    JOIN prices b ON a.owner_id = b.owner_id AND a.price >= b.price AND a.price + 2 * b.price >= -105990
    JOIN prices c ON a.owner_id = c.owner_id AND c.price = -105990 - a.price - b.price
)
SELECT owner_id, sum(if(size = 0, sets, 0))::BIGINT AS line_count, sum(if(size = 1, sets, 0))::BIGINT AS singles,
    sum(if(size = 2, sets, 0))::BIGINT AS pairs, sum(if(size = 3, sets, 0))::BIGINT AS triples
FROM found
GROUP BY ALL
