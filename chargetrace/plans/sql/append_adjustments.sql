-- Uses: items_with_orders, adjustment_lines
SELECT *, false AS is_adjustment FROM items_with_orders
UNION ALL BY NAME
SELECT *, true AS is_adjustment FROM adjustment_lines
