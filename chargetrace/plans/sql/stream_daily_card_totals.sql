-- Uses: shop
SELECT txn_date, count(*) AS txn_count, count(*) FILTER (NOT approved) AS pending_count,
    sum(least(amount, 0))::BIGINT AS outflow, sum(greatest(amount, 0))::BIGINT AS inflow,
    count(*) FILTER (loaded_at::DATE - txn_date > 7) AS late_count
FROM shop
WHERE transfer_transaction_id IS NULL
GROUP BY ALL
