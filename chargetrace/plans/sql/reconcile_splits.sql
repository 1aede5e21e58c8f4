-- Uses: match_split_orders, ledger_since, build_splits
SELECT owner_id, txn_id, amount, order_id, memo, if(match_count = 0, 'red', NULL) AS flag_color, match_count,
    coalesce(split_no, 0) AS split_no, split_amount, split_memo
FROM match_split_orders LEFT JOIN build_splits USING (owner_id, order_id)
WHERE txn_id IN (SELECT txn_id FROM ledger_since)
