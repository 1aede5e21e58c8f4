-- Each edit that can be applied, once.
SELECT DISTINCT * FROM ledger_edits
WHERE field_name IN ('memo', 'flag_color', 'category_name')
    OR (field_name = 'approved' AND new_value IN ('true', 'false'))
