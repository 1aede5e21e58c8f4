-- Each charge of the memo job once.
-- Uses: reconcile_memos
SELECT owner_id, txn_id, txn_date, amount,
    CASE match_count WHEN 0 THEN 'flagged' WHEN 1 THEN 'memoed' ELSE 'held' END AS outcome,
    min(order_id) AS order_id, min(memo) AS memo, min(flag_color) AS flag_color
FROM reconcile_memos
GROUP BY ALL
