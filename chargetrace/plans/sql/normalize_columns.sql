-- Uses: csv_headers, file_kinds
WITH styled AS (
    SELECT file_id, column_no, raw_name, name AS space_name,
        regexp_replace(lower(raw_name), '\W+', '_', 'g') AS runs_name,
        regexp_replace(lower(raw_name), '\W', '_', 'g') AS chars_name,
        coalesce(nullif(raw_name.regexp_replace('([a-z0-9])([A-Z])', '\1_\2', 'g')
            .regexp_replace('[^A-Za-z0-9]+', '_', 'g').trim('_').lower(), ''), 'x') AS snake,
        row_number() OVER (PARTITION BY file_id, snake ORDER BY column_no) AS repeat_no
    FROM csv_headers JOIN file_kinds USING (file_id)
    WHERE file_kind IN ('items', 'orders')
)
SELECT * EXCLUDE (snake, repeat_no), if(repeat_no > 1, snake || '_' || repeat_no, snake) AS snake_name,
    CASE WHEN regexp_matches(space_name, 'total|charge|amount') THEN 'money'
        WHEN contains(space_name, 'date') THEN 'date' ELSE 'text' END AS column_kind
FROM styled
