-- Uses: pending, shipments
WITH pairs AS (
    SELECT txn_id, abs(txn_date - order_date) AS distance, unnest(range(31)) AS band_days
    FROM pending c LEFT JOIN shipments s ON c.owner_id = s.owner_id AND amount = total_charged
), counted AS (
    SELECT band_days, txn_id, count(*) FILTER (distance <= band_days) AS n FROM pairs GROUP BY ALL
)
SELECT band_days::INT AS band_days, count(*) FILTER (n = 0) AS unmatched_count, count(*) FILTER (n = 1) AS single_count,
    count(*) FILTER (n > 1) AS ambiguous_count, coalesce(sum(n), 0)::BIGINT AS pair_count
FROM range(31) bands(band_days) LEFT JOIN counted USING (band_days)
GROUP BY ALL
