WITH periods AS (
    SELECT owner_id, file_id, try_strptime(file_name[1:11], '%d-%b-%Y')::DATE AS opens,
        try_strptime(file_name[16:26], '%d-%b-%Y')::DATE AS closes
    FROM report_files
    WHERE ends_with(file_name, '.csv') AND opens <= closes
        AND regexp_matches(file_name, '^\d\d-[A-Z][a-z]{2}-(19|20)\d\d_to_\d\d-[A-Z][a-z]{2}-(19|20)\d\d')
), days AS (
    SELECT owner_id, min(opens) + unnest(range(max(closes) - min(opens) + 1))::INT AS day FROM periods GROUP BY owner_id
), marked AS (
    SELECT d.owner_id, day, file_id, file_id IS NOT NULL AS covered,
        day - (dense_rank() OVER (PARTITION BY d.owner_id, covered ORDER BY day))::INT AS run
    FROM days d LEFT JOIN periods p ON p.owner_id = d.owner_id AND day BETWEEN opens AND closes
)
SELECT owner_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS day_count, covered,
    count(DISTINCT file_id) AS file_count
FROM marked
GROUP BY owner_id, covered, run
