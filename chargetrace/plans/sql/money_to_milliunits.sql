-- Uses: lines
SELECT owner_id, line_id, item_subtotal, item_subtotal_tax, item_total FROM lines
