SELECT owner_id, txn_id, txn_date, amount, account_name, payee_name
FROM ledger_txns
WHERE NOT approved AND account_name = 'SHOP Card' AND NOT contains(coalesce(payee_name, ''), 'Transfer')
