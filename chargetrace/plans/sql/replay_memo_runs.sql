-- Uses: memo_runs, read_item_reports, read_order_reports, fetched
WITH quoted AS (
    SELECT *, left(coalesce(title, ''), 35) || '...' AS short_title,
        coalesce(regexp_replace(rtrim((item_total * -0.001)::VARCHAR, '0'), '\.$', '.0'), 'nan') AS amount_text,
        if(contains(short_title, '''') AND NOT contains(short_title, '"'), '"', '''') AS mark,
        mark || short_title.replace('\', '\\').replace(mark, '\' || mark)
            .replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r') || mark AS listed
    FROM read_item_reports
), memos AS (
    SELECT file_id AS item_file_id, order_id, order_date,
        if(count(*) = 1, min(short_title), format('({}): [{}] -- [{}]', count(*),
            string_agg(amount_text, ', ' ORDER BY record_no), string_agg(listed, ', ' ORDER BY record_no))) AS memo
    FROM quoted
    GROUP BY file_id, order_id, order_date
), candidates AS (
    SELECT response_id, total_charged AS amount, order_date, memo AS order_memo
    FROM memo_runs JOIN read_order_reports ON file_id = order_file_id
        JOIN memos USING (item_file_id, order_id, order_date)
), charges AS (
    SELECT response_id, txn_id, amount, count(order_memo) AS match_count,
        CASE count(order_memo) WHEN 0 THEN 'No match found' WHEN 1 THEN min(order_memo) END AS memo
    FROM fetched t LEFT JOIN candidates USING (response_id, amount)
    WHERE contains(account_name, 'SHOP') AND NOT approved
        AND txn_date >= (SELECT min(order_date) - 7 FROM candidates c WHERE c.response_id = t.response_id)
    GROUP BY response_id, txn_id, amount
), compared AS (
    SELECT *, lag(memo IGNORE NULLS) OVER earlier AS previous_memo,
        lag(if(match_count <= 1, match_count, NULL) IGNORE NULLS) OVER earlier AS previous_count
    FROM charges JOIN memo_runs USING (response_id)
    WINDOW earlier AS (PARTITION BY owner_id, txn_id ORDER BY fetched_at, response_id)
)
SELECT owner_id, response_id, txn_id, item_file_id, order_file_id, amount, match_count, memo,
    if(match_count = 0, 'red', NULL) AS flag_color, previous_memo,
    CASE WHEN match_count > 1 THEN 'held' WHEN previous_count IS NULL THEN 'first'
        WHEN (previous_count, match_count) = (0, 1) THEN 'found' WHEN (previous_count, match_count) = (1, 0) THEN 'lost'
        WHEN memo <> previous_memo THEN 'revised' ELSE 'same' END AS effect
FROM compared
