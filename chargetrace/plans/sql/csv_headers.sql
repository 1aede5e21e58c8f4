-- The header cells of every file, with the column names that they give.
-- Uses: csv_cells
SELECT file_id, column_no, coalesce(content, '') AS raw_name, replace(lower(raw_name), ' ', '_') AS name
FROM csv_cells
WHERE record_no = 0
