-- Uses: reconcile_splits, append_adjustments
WITH charges AS (
    SELECT owner_id, txn_id, amount, count(*) OVER (PARTITION BY owner_id, amount) AS rivals
    FROM reconcile_splits
    WHERE match_count = 0
), credits AS (
    SELECT owner_id, order_id, sum((nullif(
        regexp_extract(translate(gift_amount, '$,', ''), '^ *(-?\d{1,9}(\.\d{1,3})?) *$', 1), ''
    )::DECIMAL(12, 3) * 1000)::BIGINT)::BIGINT AS credit
    FROM gift_card_payments SEMI JOIN (FROM append_adjustments WHERE NOT is_adjustment) USING (owner_id, order_id)
    GROUP BY ALL
    HAVING credit <> 0
), entries AS (
    SELECT *, count(*) OVER whole AS n, sum(item_total) OVER whole AS amount,
        row_number() OVER (whole ORDER BY is_adjustment, line_id NULLS LAST) AS entry_no
    FROM (
        SELECT owner_id, order_id, is_adjustment, line_id, coalesce(title, '') AS title, item_total
        FROM append_adjustments SEMI JOIN credits USING (owner_id, order_id)
        UNION ALL
        SELECT owner_id, order_id, false, NULL, 'Gift Card', credit FROM credits
    )
    WINDOW whole AS (PARTITION BY owner_id, order_id)
), outcomes AS (
    SELECT owner_id, txn_id, amount, CASE WHEN count(order_id) = 0 THEN 'no_order'
        WHEN count(DISTINCT order_id) > 1 OR min(rivals) > 1 THEN 'ambiguous' ELSE 'itemised' END AS outcome
    FROM charges LEFT JOIN entries USING (owner_id, amount)
    GROUP BY owner_id, txn_id, amount
)
SELECT o.owner_id, txn_id, o.amount::BIGINT AS amount, outcome, order_id, '(' || n || ' items)' AS memo,
    coalesce(entry_no, 0)::INT AS split_no, item_total AS split_amount, title AS split_memo
FROM outcomes o LEFT JOIN entries e ON outcome = 'itemised' AND e.owner_id = o.owner_id AND e.amount = o.amount
