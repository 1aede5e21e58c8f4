-- Uses: match_amount_left
SELECT * FROM match_amount_left WHERE match_count > 0
