-- Uses: recent_charges, recent_items, small_sets, charge_sets
SELECT owner_id, txn_id, txn_date, c.amount,
    (SELECT count(item_total)::INT FROM recent_items p WHERE p.owner_id = c.owner_id) AS pool_size,
    s.amount AS nearest_total, c.amount - s.amount AS difference
FROM recent_charges c LEFT JOIN small_sets s USING (owner_id)
WHERE txn_id NOT IN (SELECT txn_id FROM charge_sets)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY abs(c.amount - s.amount), s.amount) = 1
