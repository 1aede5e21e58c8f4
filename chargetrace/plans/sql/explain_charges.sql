-- Uses: charge_sets
SELECT owner_id, txn_id, amount, line_ids, line_count FROM charge_sets
