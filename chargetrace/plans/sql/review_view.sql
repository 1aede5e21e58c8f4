SELECT owner_id, txn_id, txn_date, payee_name, account_name, category_name, memo,
    (amount * -0.001)::DECIMAL(18, 3) AS spent
FROM ledger_txns
WHERE NOT approved AND txn_date >= DATE '2021-05-21'
