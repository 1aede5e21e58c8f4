-- Uses: pending_charges, uncategorized_charges, non_transfer_charges
WITH marked AS (
    SELECT *, txn_id IN (SELECT txn_id FROM pending_charges) AS for_memos,
        txn_id IN (SELECT txn_id FROM uncategorized_charges) AS for_splits,
        txn_id IN (SELECT txn_id FROM non_transfer_charges) AS for_combinations
    FROM ledger_txns
)
SELECT owner_id, for_memos, for_splits, for_combinations, count(*) AS txn_count, sum(amount)::BIGINT AS amount,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM marked
GROUP BY ALL
