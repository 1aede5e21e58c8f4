-- Uses: pending
SELECT owner_id, txn_id, txn_date, amount, account_name, payee_name FROM pending
