-- The item report with its date and money read.
SELECT line_id, owner_id, order_id, title, category, loaded_at, order_date AS date_text, item_total AS total_text,
    CASE
        WHEN regexp_full_match(order_date, ' *(19|20)\d\d-\d\d-\d\d *') THEN try_strptime(order_date, '%Y-%m-%d')
        WHEN regexp_full_match(order_date, ' *\d\d?/\d\d?/(19|20)\d\d *') THEN try_strptime(order_date, '%m/%d/%Y')
        WHEN regexp_full_match(order_date, ' *\d\d?/\d\d?/\d\d *') THEN try_strptime(order_date, '%m/%d/%y')
    END::DATE AS order_date,
    (nullif(regexp_extract(translate(COLUMNS('^item_.*'), '$,', ''), '^ *(-?\d{1,9}(\.\d{1,3})?) *$', 1), '')
        ::DECIMAL(12, 3) * -1000)::BIGINT AS "\0"
FROM item_report
