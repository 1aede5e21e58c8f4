-- Uses: lines, order_totals
SELECT owner_id, order_id, line_id, title, item_total FROM lines JOIN order_totals USING (owner_id, order_id)
