-- Uses: pending, band_links
SELECT owner_id,
    CASE WHEN age <= 7 THEN 'week' WHEN age <= 30 THEN 'month' WHEN age <= 90 THEN 'quarter'
        ELSE 'older' END AS age_band,
    count(*) AS charge_count, sum(amount)::BIGINT AS amount, min(txn_date) AS oldest_date,
    count(*) FILTER (links = 1) AS clearable_count, count(*) FILTER (flag_color = 'red') AS red_count
FROM (SELECT *, DATE '2021-06-30' - txn_date AS age FROM pending)
LEFT JOIN (SELECT txn_id, count(*) AS links FROM band_links GROUP BY ALL) USING (txn_id)
GROUP BY ALL
