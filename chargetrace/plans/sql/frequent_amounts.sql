-- Uses: shipments
SELECT total_charged, count(*) AS estimated_count, (SELECT count(total_charged) FROM shipments) AS shipment_count
FROM shipments
WHERE total_charged IS NOT NULL
GROUP BY total_charged
HAVING count(*) >= 0.0005 * (SELECT count(total_charged) FROM shipments)
