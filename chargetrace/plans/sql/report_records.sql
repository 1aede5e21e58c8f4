-- The records of item and order reports, with their dates and money read.
-- Uses: raw_records
SELECT file_id, record_no, owner_id, modified_at, file_kind, broken, order_id, title,
    CASE
        WHEN regexp_full_match(COLUMNS('.*_date'), ' *(19|20)\d\d-\d\d-\d\d *')
            THEN try_strptime(COLUMNS('.*_date'), '%Y-%m-%d')
        WHEN regexp_full_match(COLUMNS('.*_date'), ' *\d\d?/\d\d?/(19|20)\d\d *')
            THEN try_strptime(COLUMNS('.*_date'), '%m/%d/%Y')
        WHEN regexp_full_match(COLUMNS('.*_date'), ' *\d\d?/\d\d?/\d\d *')
            THEN try_strptime(COLUMNS('.*_date'), '%m/%d/%y')
    END::DATE AS "\0",
    (nullif(regexp_extract(translate(COLUMNS('.*(total|charge).*'), '$,', ''), '^ *(-?\d{1,9}(\.\d{1,3})?) *$', 1), '')
        ::DECIMAL(12, 3) * -1000)::BIGINT AS "\0"
FROM raw_records
