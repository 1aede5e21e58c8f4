-- Uses: payee_exclusions
SELECT owner_id, txn_id, txn_date, payee_name, memo, (amount * -0.001)::DECIMAL(18, 3) AS spent
FROM (SELECT *, lower(regexp_replace(payee_name, '[^A-Za-z]', '', 'g')) AS payee_key FROM ledger_txns)
ANTI JOIN (FROM payee_exclusions WHERE excluded) USING (owner_id, payee_key)
WHERE NOT approved AND account_name = 'SHOP Card' AND txn_date >= DATE '2021-01-01'
