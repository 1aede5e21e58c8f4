-- Uses: lines
SELECT owner_id, line_id, order_id, order_date, item_total FROM lines WHERE order_date > DATE '2021-06-30' - 15
