-- Uses: lines
SELECT line_id, owner_id, order_id, order_date, title, (COLUMNS('^item_.*') * -0.001)::DECIMAL(18, 3) AS "\0" FROM lines
