-- Every cell of every file. The header is record 0.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
            '("([^"]|"")*"?|[^,\n]*?)(,$|,|\r?\n|$)') AS found
        FROM report_files
    )
), ended AS (
    SELECT * FROM tokens WHERE token <> ''
    UNION ALL
    -- A comma at the very end of a file is followed by an empty cell.
    SELECT file_id, '', max(place) + 1 FROM tokens WHERE token <> '' GROUP BY file_id
), cells AS (
    SELECT *, regexp_full_match(token, '"([^"]|"")*') AS is_open,
        if(is_open, token, regexp_replace(token, '(,|\r?\n)$', '')) AS raw
    FROM ended
), placed AS (
    SELECT *, count(*) FILTER (is_open OR NOT ends_with(token, ','))
        OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM cells
), kept AS (
    SELECT * FROM placed QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line_no) > 1
)
SELECT file_id, (dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS record_no,
    (row_number() OVER (PARTITION BY file_id, line_no ORDER BY place))::INT AS column_no, is_open,
    nullif(if(starts_with(raw, '"'), replace(raw[2:if(is_open, -1, -2)], '""', '"'), raw), '') AS content
FROM kept
