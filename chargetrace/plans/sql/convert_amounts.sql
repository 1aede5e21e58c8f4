SELECT owner_id, txn_id, txn_date, (amount * -0.001)::DECIMAL(18, 3) AS amount FROM ledger_txns
