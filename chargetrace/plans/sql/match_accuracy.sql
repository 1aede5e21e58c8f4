-- Uses: shop, shipments, memo_count
WITH confirmed AS (
    SELECT owner_id, txn_id, txn_date, amount, arg_max(order_id, (confirmed_at, order_id)) AS confirmed_order
    FROM shop JOIN confirmed_matches USING (owner_id, txn_id)
    GROUP BY ALL
), equal AS (
    SELECT txn_id, shipment_id, order_id, order_date, abs(txn_date - order_date) AS distance
    FROM confirmed c JOIN shipments s ON c.owner_id = s.owner_id AND amount = total_charged
), answers AS (
    SELECT 'amount' AS match_method, txn_id, min(order_id) AS order_id FROM equal GROUP BY txn_id HAVING count(*) = 1
    UNION ALL
    SELECT 'date_band', txn_id, min(order_id) FROM equal WHERE distance <= 5 GROUP BY txn_id HAVING count(*) = 1
    UNION ALL
    SELECT 'nearest_date', txn_id, first(order_id ORDER BY distance, order_date, shipment_id)
    FROM equal
    WHERE distance IS NOT NULL
    GROUP BY txn_id
    UNION ALL
    SELECT 'whole_order', txn_id, min(order_id)
    FROM confirmed c JOIN memo_count o ON c.owner_id = o.owner_id AND amount = order_total
    GROUP BY txn_id
    HAVING count(*) = 1
)
SELECT match_method, count(*) AS confirmed_count, count(order_id) AS answered_count,
    count(*) FILTER (order_id = confirmed_order) AS right_count
FROM (SELECT *, unnest(['amount', 'date_band', 'nearest_date', 'whole_order']) AS match_method FROM confirmed)
LEFT JOIN answers USING (match_method, txn_id)
GROUP BY ALL
