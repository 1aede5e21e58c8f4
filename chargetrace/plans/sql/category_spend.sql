WITH named AS (
    SELECT owner_id, date_trunc('month', txn_date)::DATE AS month_start, coalesce(group_name, '(none)') AS group_name,
        coalesce(c.category_name, '(none)') AS category_name, amount,
        if(contains(account_name, 'SHOP') AND NOT approved, amount, 0) AS pending_amount
    FROM ledger_txns LEFT JOIN budget_categories c USING (category_id)
    WHERE transfer_transaction_id IS NULL
)
SELECT owner_id, month_start,
    CASE WHEN group_name IS NULL THEN 'month' WHEN category_name IS NULL THEN 'group' ELSE 'category' END AS grain,
    group_name, category_name, count(*) AS txn_count, sum(amount)::BIGINT AS amount,
    sum(pending_amount)::BIGINT AS pending_amount
FROM named
GROUP BY owner_id, month_start, ROLLUP (group_name, category_name)
