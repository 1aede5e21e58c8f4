-- Uses: lines
SELECT date_text AS spelling, order_date, count(*) AS line_count FROM lines GROUP BY ALL
