-- Uses: memo_outcomes
WITH tagged AS (
    SELECT owner_id, 'item' AS tag FROM item_report
    UNION ALL SELECT owner_id, 'order' FROM order_report
    UNION ALL SELECT owner_id, 'ledger' FROM ledger_txns
    UNION ALL SELECT owner_id, outcome FROM memo_outcomes
)
SELECT owner_id, count(*) FILTER (tag = 'item') AS item_rows, count(*) FILTER (tag = 'order') AS order_rows,
    count(*) FILTER (tag = 'ledger') AS ledger_rows,
    count(*) FILTER (tag IN ('memoed', 'flagged', 'held')) AS charge_count,
    count(*) FILTER (tag = 'memoed') AS memoed_count, count(*) FILTER (tag = 'flagged') AS flagged_count,
    count(*) FILTER (tag = 'held') AS held_count
FROM tagged
GROUP BY ALL
