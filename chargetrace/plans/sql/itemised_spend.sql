-- Uses: match_split_orders, ledger_since, lines, adjustment_lines
WITH charges AS (
    SELECT m.*, txn_date FROM match_split_orders m JOIN ledger_since USING (txn_id)
), parts AS (
    SELECT owner_id, txn_id, txn_date, coalesce(category, '(unknown)') AS product_group, item_total AS amount
    FROM charges JOIN lines USING (owner_id, order_id)
    WHERE match_count = 1 AND item_total IS NOT NULL
    UNION ALL
    SELECT owner_id, txn_id, txn_date, '(fees)', item_total
    FROM charges JOIN adjustment_lines USING (owner_id, order_id)
    WHERE match_count = 1
    UNION ALL
    SELECT DISTINCT owner_id, txn_id, txn_date, if(match_count = 0, '(unmatched)', '(ambiguous)'), amount
    FROM charges
    WHERE match_count <> 1
)
SELECT owner_id, date_trunc('month', txn_date)::DATE AS month_start, product_group, sum(amount)::BIGINT AS amount,
    count(DISTINCT txn_id) AS charge_count
FROM parts
GROUP BY ALL
