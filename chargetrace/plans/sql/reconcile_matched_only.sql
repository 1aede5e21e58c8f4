-- Uses: reconcile_memos
SELECT m.owner_id, txn_id, m.txn_date, m.amount, shipment_id, order_id, m.memo, t.flag_color, category_name, match_count
FROM reconcile_memos m JOIN ledger_txns t USING (txn_id)
WHERE match_count > 0
