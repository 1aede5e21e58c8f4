-- Uses: order_totals
SELECT owner_id, order_id, 'Fees Promotions Coupons' AS title, adjustment AS item_total
FROM order_totals
WHERE adjustment IS NOT NULL
