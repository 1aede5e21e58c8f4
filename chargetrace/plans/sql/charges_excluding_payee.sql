SELECT owner_id, txn_id, txn_date, payee_name, memo, (amount * -0.001)::DECIMAL(18, 3) AS spent
FROM ledger_txns
WHERE NOT approved AND account_name = 'SHOP Card' AND txn_date >= DATE '2021-01-01'
    AND payee_name IS DISTINCT FROM 'Audio Club'
