SELECT owner_id, line_id, title, left(coalesce(title, ''), 35) || '...' AS short_title FROM item_report
