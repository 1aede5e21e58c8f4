-- Uses: uncategorized_charges, memo_count
SELECT c.owner_id, txn_id, amount, order_id, count(order_id) OVER (PARTITION BY txn_id) AS match_count
FROM uncategorized_charges c LEFT JOIN memo_count o ON c.owner_id = o.owner_id AND amount = order_total
