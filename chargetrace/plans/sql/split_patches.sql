-- The split job's update for each charge that it does not hold back.
-- Uses: reconcile_splits
SELECT owner_id, txn_id, memo, flag_color,
    coalesce(list({'amount': split_amount, 'memo': split_memo} ORDER BY split_no) FILTER (split_no > 0), []) AS splits
FROM reconcile_splits
WHERE match_count <= 1
GROUP BY ALL
