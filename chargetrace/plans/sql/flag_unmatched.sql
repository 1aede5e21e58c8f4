-- Uses: reconcile_memos
SELECT m.owner_id, txn_id, shipment_id, t.flag_color AS old_flag, m.flag_color
FROM reconcile_memos m JOIN ledger_txns t USING (txn_id)
