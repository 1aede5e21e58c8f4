-- Uses: reconcile_memos
SELECT m.owner_id, txn_id, shipment_id, t.memo AS old_memo, m.memo
FROM reconcile_memos m JOIN ledger_txns t USING (txn_id)
