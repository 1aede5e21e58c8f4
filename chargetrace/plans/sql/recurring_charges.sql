-- Uses: shop, shipments
WITH gaps AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY owner_id, payee_name, amount ORDER BY txn_date) AS gap
    FROM (
        SELECT DISTINCT owner_id, payee_name, amount, txn_date
        FROM shop
        WHERE amount < 0 AND transfer_transaction_id IS NULL AND payee_name IS NOT NULL
    )
), series AS (
    SELECT owner_id, payee_name, amount, count(*) AS date_count,
        count(*) FILTER (gap BETWEEN 27 AND 33) AS monthly_gaps, min(txn_date) AS first_date, max(txn_date) AS last_date
    FROM gaps
    GROUP BY ALL
)
SELECT *, EXISTS (FROM shipments s WHERE s.owner_id = series.owner_id AND total_charged = amount) AS has_order
FROM series
WHERE date_count >= 3 AND 4 * monthly_gaps >= 3 * (date_count - 1)
