-- Transactions on the shop's accounts.
SELECT * FROM ledger_txns WHERE contains(account_name, 'SHOP')
