-- Uses: memo_outcomes
SELECT t.owner_id, txn_id, t.txn_date, t.amount, approved, category_name,
    if(m.outcome <> 'held', m.memo, t.memo) AS memo, if(m.outcome <> 'held', m.flag_color, t.flag_color) AS flag_color,
    coalesce(m.outcome, 'untouched') AS outcome
FROM ledger_txns t LEFT JOIN memo_outcomes m USING (txn_id)
