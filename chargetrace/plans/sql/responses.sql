-- Each response once, with its outcome and the JSON at data.transactions.
SELECT response_id, owner_id, fetched_at, deliveries, try_cast(json_text AS JSON) -> '$.data.transactions' AS listed,
    CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(listed) = 'ARRAY' THEN 'good' ELSE 'bad_body' END AS outcome
FROM (SELECT *, count(*) AS deliveries FROM ledger_responses GROUP BY ALL)
