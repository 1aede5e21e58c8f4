-- Uses: shop, shipments
WITH priced AS (
    SELECT owner_id, order_id, order_date, total_charged AS amount FROM shipments WHERE total_charged IS NOT NULL
), payable AS (
    SELECT owner_id, order_date, amount FROM priced
    UNION
    SELECT owner_id, order_date, sum(amount) FROM priced WHERE order_id IS NOT NULL
    GROUP BY owner_id, order_id, order_date
), purchases AS (
    SELECT owner_id, lower(regexp_replace(payee_name, '[^A-Za-z]', '', 'g')) AS payee_key, approved AS is_approved,
        EXISTS (FROM payable p WHERE p.owner_id = t.owner_id AND txn_date - order_date BETWEEN -16 AND 56) AS has_any,
        EXISTS (
            FROM payable p
            WHERE p.owner_id = t.owner_id AND p.amount = t.amount AND txn_date - order_date BETWEEN -16 AND 56
        ) AS has_equal
    FROM shop t
    WHERE amount < 0 AND transfer_transaction_id IS NULL
), payees AS (
    SELECT owner_id, payee_key, count(*) AS charges, count(*) FILTER (is_approved) AS approved,
        count(*) FILTER (has_any) AS covered, count(*) FILTER (has_equal) AS matched
    FROM purchases
    WHERE payee_key <> ''
    GROUP BY ALL
), polled AS (
    SELECT p.*, count(o.owner_id) AS voters, count(*) FILTER (4 * o.matched < o.covered) AS orderless_voters
    FROM payees p LEFT JOIN (FROM payees WHERE covered >= 3) o ON o.payee_key = p.payee_key AND o.owner_id <> p.owner_id
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN matched > 0 AND 4 * matched >= covered THEN 'has_orders'
        WHEN voters >= 3 THEN if(2 * orderless_voters > voters, 'orderless_elsewhere', 'orders_elsewhere')
        WHEN covered >= 3 AND approved > 0 THEN 'orderless'
        ELSE 'unknown'
    END AS verdict,
    verdict LIKE 'orderless%' AS excluded
FROM polled
