-- Uses: memo_outcomes
SELECT owner_id, txn_id, amount, order_id, memo, flag_color FROM memo_outcomes WHERE outcome <> 'held'
