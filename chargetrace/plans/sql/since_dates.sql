-- Uses: lines, shipments, attach_summaries
WITH bounds AS (
    SELECT owner_id,
        (SELECT min(order_date) - 7 FROM attach_summaries x WHERE x.owner_id = o.owner_id) AS since_memos,
        (SELECT min(order_date) - 7 FROM lines x WHERE x.owner_id = o.owner_id) AS since_splits,
        (SELECT min(order_date) - 10 FROM shipments x WHERE x.owner_id = o.owner_id) AS since_band
    FROM (SELECT owner_id FROM item_report UNION SELECT owner_id FROM order_report) o
)
SELECT bounds.*, count(*) FILTER (txn_date >= since_memos) AS txns_memos,
    count(*) FILTER (txn_date >= since_splits) AS txns_splits, count(*) FILTER (txn_date >= since_band) AS txns_band
FROM bounds LEFT JOIN ledger_txns USING (owner_id)
GROUP BY ALL
