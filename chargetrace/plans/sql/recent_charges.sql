-- The charges of the combination search.
-- Uses: non_transfer_charges
SELECT owner_id, txn_id, txn_date, amount FROM non_transfer_charges WHERE txn_date >= DATE '2021-05-21'
