-- Uses: shop
SELECT owner_id, txn_id, txn_date, amount, account_name, payee_name
FROM shop
WHERE category_name = 'Uncategorized' AND transfer_transaction_id IS NULL
