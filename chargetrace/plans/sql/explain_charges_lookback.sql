-- Uses: non_transfer_charges, lines
WITH pool AS (
    SELECT owner_id, txn_id, amount, line_id AS id, order_id, item_total AS price
    FROM non_transfer_charges JOIN lines USING (owner_id)
    WHERE order_date > txn_date - 15 AND order_date <= txn_date
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY order_date DESC, line_id) <= 30
), found AS (
    SELECT owner_id, txn_id, amount, [id] AS ids, [order_id] AS order_ids FROM pool WHERE price = amount
    UNION ALL
    SELECT a.owner_id, txn_id, a.amount, [a.id, b.id], [a.order_id, b.order_id]
    FROM pool a JOIN pool b USING (txn_id)
    WHERE a.id < b.id AND a.price + b.price = a.amount
    UNION ALL
    SELECT a.owner_id, txn_id, a.amount, [a.id, b.id, c.id], [a.order_id, b.order_id, c.order_id]
    FROM pool a JOIN pool b USING (txn_id) JOIN pool c USING (txn_id)
    WHERE a.id < b.id AND b.id < c.id AND c.price = a.amount - a.price - b.price
)
SELECT owner_id, txn_id, amount, array_to_string(ids, ',') AS line_ids, len(ids)::INT AS line_count,
    len(list_distinct(order_ids))::INT AS order_count
FROM found
