-- Uses: csv_cells, csv_headers
WITH styled AS (
    SELECT file_id, column_no,
        coalesce(nullif(raw_name.regexp_replace('([a-z0-9])([A-Z])', '\1_\2', 'g')
            .regexp_replace('[^A-Za-z0-9]+', '_', 'g').trim('_').lower(), ''), 'x') AS snake,
        row_number() OVER (PARTITION BY file_id, snake ORDER BY column_no) AS repeat_no,
        if(repeat_no > 1, snake || '_' || repeat_no, snake) AS column_name
    FROM csv_headers
), reports AS (
    SELECT file_id, owner_id, len(names) AS width,
        CASE WHEN names @> ['order_date', 'order_id', 'title', 'item_total'] THEN 'items'
            WHEN names @> ['order_date', 'order_id', 'shipping_charge', 'total_promotions', 'total_charged']
                THEN 'orders' END AS report_kind
    FROM report_files JOIN (SELECT file_id, list(column_name) AS names FROM styled GROUP BY ALL) USING (file_id)
    WHERE ends_with(file_name, '.csv')
), sound AS (
    SELECT * FROM csv_cells JOIN reports USING (file_id)
    WHERE record_no > 0 AND report_kind IS NOT NULL
    WINDOW whole AS (PARTITION BY file_id, record_no)
    QUALIFY count(*) OVER whole = width AND NOT bool_or(is_open) OVER whole
)
SELECT file_id, record_no, column_no, owner_id, report_kind, column_name,
    CASE WHEN regexp_matches(column_name, 'total|charge|amount') THEN 'money'
        WHEN contains(column_name, 'date') THEN 'date' ELSE 'text' END AS column_kind,
    content AS raw_value,
    CASE WHEN column_kind = 'money' THEN
        (nullif(regexp_extract(translate(content, '$,', ''), '^ *(-?\d{1,9}(\.\d{1,3})?) *$', 1), '')
            ::DECIMAL(12, 3) * -1000)::BIGINT END AS money_value,
    CASE WHEN column_kind <> 'date' THEN NULL
        WHEN regexp_full_match(content, ' *(19|20)\d\d-\d\d-\d\d *') THEN try_strptime(content, '%Y-%m-%d')
        WHEN regexp_full_match(content, ' *\d\d?/\d\d?/(19|20)\d\d *') THEN try_strptime(content, '%m/%d/%Y')
        WHEN regexp_full_match(content, ' *\d\d?/\d\d?/\d\d *') THEN try_strptime(content, '%m/%d/%y')
    END::DATE AS date_value
FROM sound JOIN styled USING (file_id, column_no)
