-- Uses: lines
SELECT owner_id, txn_id, txn_date, amount, account_name, payee_name
FROM ledger_txns t
WHERE txn_date >= (SELECT min(order_date) - 7 FROM lines l WHERE l.owner_id = t.owner_id)
