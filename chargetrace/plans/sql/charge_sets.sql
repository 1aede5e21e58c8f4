-- The sets of up to three lines that sum to each recent charge.
-- Uses: recent_charges, small_sets
SELECT *, array_to_string(ids, ',') AS line_ids, len(ids)::INT AS line_count
FROM recent_charges JOIN small_sets USING (owner_id, amount)
