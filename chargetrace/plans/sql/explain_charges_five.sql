-- A set of four or five lines is its first two and a later set of two or three.
-- Uses: recent_charges, small_sets, charge_sets
WITH starts AS MATERIALIZED (
    SELECT owner_id, txn_id, c.amount, ids, c.amount - s.amount AS rest
    FROM recent_charges c JOIN small_sets s USING (owner_id)
    WHERE len(ids) = 2
), found AS (
    SELECT owner_id, txn_id, amount, ids FROM charge_sets
    UNION ALL
    SELECT a.owner_id, txn_id, a.amount, a.ids || b.ids
    FROM starts a JOIN small_sets b ON a.owner_id = b.owner_id AND b.amount = rest
    WHERE len(b.ids) >= 2 AND a.ids[2] < b.ids[1]
)
SELECT owner_id, txn_id, amount, len(ids)::INT AS line_count, count(*) AS combination_count,
    array_to_string(min(ids), ',') AS first_line_ids
FROM found
GROUP BY owner_id, txn_id, amount, len(ids)
