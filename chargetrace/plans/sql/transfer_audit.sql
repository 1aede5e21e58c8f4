SELECT t.owner_id, t.txn_id, t.amount, o.txn_id AS other_txn_id, o.amount AS other_amount,
    CASE WHEN t.transfer_transaction_id IS NULL THEN 'payee_only' WHEN o.txn_id IS NULL THEN 'missing_leg'
        WHEN o.transfer_transaction_id IS DISTINCT FROM t.txn_id THEN 'one_way'
        WHEN t.amount + o.amount <> 0 THEN 'unequal' ELSE 'paired' END AS verdict
FROM ledger_txns t
LEFT JOIN ledger_txns o ON o.owner_id = t.owner_id AND o.txn_id = t.transfer_transaction_id AND o.txn_id <> t.txn_id
WHERE t.transfer_transaction_id IS NOT NULL OR contains(t.payee_name, 'Transfer')
