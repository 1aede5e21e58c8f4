WITH taken AS (
    SELECT 'any_csv' AS name_rule, * FROM report_files
    UNION ALL
    SELECT 'range_prefix', * FROM report_files WHERE regexp_matches(file_name, '^\d\d-\w{3}-\d{4}_to_\d\d-\w{3}-\d{4}')
    UNION ALL
    SELECT 'range_exact', * FROM report_files WHERE file_name SIMILAR TO '\d\d-\w{3}-\d{4}_to_\d\d-\w{3}-\d{4}\.csv'
)
SELECT owner_id, name_rule, file_id, file_name, modified_at, count(*) OVER files AS file_count
FROM taken
WHERE ends_with(file_name, '.csv')
WINDOW files AS (PARTITION BY owner_id, name_rule)
QUALIFY row_number() OVER (files ORDER BY modified_at DESC, file_id DESC) = 1
