-- Uses: shop, lines
SELECT r.owner_id, txn_id, amount, count(line_id) OVER refund AS candidate_count, line_id, order_id, title,
    (txn_date - order_date)::INT AS days_since_order
FROM shop r
LEFT JOIN lines l ON r.owner_id = l.owner_id AND item_total = -amount AND txn_date - order_date BETWEEN 0 AND 90
WHERE amount > 0 AND transfer_transaction_id IS NULL
WINDOW refund AS (PARTITION BY txn_id)
QUALIFY row_number() OVER (refund ORDER BY order_date DESC, line_id) = 1
