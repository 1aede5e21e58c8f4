-- Uses: file_kinds, read_item_reports, read_order_reports, responses, fetched
WITH chosen AS (
    SELECT arg_max(file_id, (modified_at, file_id)) AS file_id FROM file_kinds GROUP BY owner_id, file_kind
), needed AS (
    SELECT owner_id, min(order_date) - 7 AS since_date, max(order_date) + 5 AS until_date
    FROM read_item_reports i JOIN read_order_reports o USING (owner_id, order_id, order_date)
    WHERE i.file_id IN (FROM chosen) AND o.file_id IN (FROM chosen)
    GROUP BY owner_id
), newest AS (
    SELECT owner_id, response_id, since_date AS fetched_since, fetched_at
    FROM ledger_responses
    WHERE response_id IN (SELECT response_id FROM responses WHERE outcome = 'good')
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY fetched_at DESC, response_id DESC) = 1
), known AS (
    FROM fetched
    QUALIFY row_number() OVER (PARTITION BY owner_id, txn_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT *,
    CASE WHEN response_id IS NULL THEN 'first_fetch' WHEN fetched_since > since_date THEN 'reach_back'
        WHEN fetched_at::DATE <= until_date THEN 'fetch_again' ELSE 'none' END AS action,
    (SELECT count(*) FROM known k WHERE k.owner_id = needed.owner_id AND k.response_id <> newest.response_id
        AND contains(account_name, 'SHOP') AND NOT approved AND txn_date >= since_date) AS missed_charges
FROM needed LEFT JOIN newest USING (owner_id)
