SELECT owner_id, txn_id, amount, count(*)::INT AS split_count, coalesce(sum(part.amount), 0)::BIGINT AS split_total,
    amount - split_total AS difference,
    CASE WHEN count(part.amount) < count(*) THEN 'missing_amount' WHEN difference <> 0 THEN 'unbalanced'
        ELSE 'balanced' END AS verdict,
    (count(*) FILTER (trim(coalesce(part.memo, ''), ' ') = ''))::INT AS blank_memos
FROM (SELECT owner_id, txn_id, amount, unnest(subtransactions) AS part FROM ledger_txns)
GROUP BY owner_id, txn_id, amount
