-- Uses: memo_outcomes
SELECT t.owner_id, txn_id, t.txn_date, t.amount, payee_name, account_name, category_id, category_name, m.memo, approved,
    m.flag_color, transfer_transaction_id
FROM memo_outcomes m JOIN ledger_txns t USING (txn_id)
WHERE outcome <> 'held'
