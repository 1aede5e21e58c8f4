-- Uses: reconcile_splits, shipment_contents, shipments, lines
WITH charges AS (
    SELECT owner_id, txn_id, amount, count(*) OVER (PARTITION BY owner_id, amount) AS rivals
    FROM reconcile_splits
    WHERE match_count = 0
), parcels AS (
    SELECT c.*, total_charged AS amount, shipping_charge - total_promotions AS fees
    FROM shipment_contents c JOIN shipments USING (shipment_id)
), packed AS (
    SELECT shipment_id, unnest(string_split(line_ids, ','))::BIGINT AS line_id FROM parcels
), disputed AS (
    SELECT shipment_id FROM packed QUALIFY count(*) OVER (PARTITION BY line_id) > 1
), outcomes AS (
    SELECT owner_id, txn_id, amount, min(shipment_id) AS fitting,
        CASE WHEN count(shipment_id) = 0 THEN 'no_shipment'
            WHEN count(shipment_id) > 1 OR min(rivals) > 1 THEN 'ambiguous'
            WHEN bool_or(line_ids IS NULL OR shipment_id IN (FROM disputed)) THEN 'contents_unknown'
            ELSE 'itemised' END AS outcome
    FROM charges LEFT JOIN parcels USING (owner_id, amount)
    GROUP BY owner_id, txn_id, amount
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY shipment_id) AS n,
        row_number() OVER (PARTITION BY shipment_id ORDER BY line_id NULLS LAST) AS entry_no
    FROM (
        SELECT shipment_id, order_id, line_id, coalesce(title, '') AS title, item_total
        FROM packed JOIN lines USING (line_id)
        UNION ALL
        SELECT shipment_id, order_id, NULL, 'Fees Promotions Coupons', fees FROM parcels WHERE fees <> 0
    )
)
SELECT owner_id, txn_id, amount, outcome, shipment_id, order_id, if(n > 1, format('({} items)', n), title) AS memo,
    if(n > 1, entry_no, 0)::INT AS split_no, if(n > 1, item_total, NULL) AS split_amount,
    if(n > 1, title, NULL) AS split_memo
FROM outcomes LEFT JOIN entries ON outcome = 'itemised' AND shipment_id = fitting
