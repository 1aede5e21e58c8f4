-- Uses: pending, band_links, match_amount_inner, memo_count, explain_charges_lookback
WITH candidates AS (
    SELECT txn_id, 1 AS step, order_id, NULL AS line_ids FROM band_links
    UNION ALL SELECT txn_id, 2, order_id, NULL FROM match_amount_inner
    UNION ALL SELECT txn_id, 3, order_id, NULL FROM pending JOIN memo_count USING (owner_id) WHERE amount = order_total
    UNION ALL SELECT txn_id, 4, NULL, line_ids FROM explain_charges_lookback
), first_found AS (
    SELECT txn_id, step, count(*) AS n, min(order_id) AS order_id, min(line_ids) AS line_ids
    FROM candidates
    GROUP BY txn_id, step
    QUALIFY step = min(step) OVER (PARTITION BY txn_id)
)
SELECT owner_id, txn_id, amount,
    coalesce(['date_band', 'amount', 'whole_order', 'combination'][step], 'none') AS match_method,
    coalesce(n, 0) AS candidate_count, if(n = 1, order_id, NULL) AS order_id, if(n = 1, line_ids, NULL) AS line_ids
FROM pending LEFT JOIN first_found USING (txn_id)
