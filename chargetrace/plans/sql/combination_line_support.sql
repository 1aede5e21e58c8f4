-- Uses: charge_sets
WITH support AS (
    SELECT owner_id, txn_id, line_id, combination_count, count(*) AS support_count
    FROM (SELECT *, count(*) OVER (PARTITION BY txn_id) AS combination_count FROM charge_sets), unnest(ids) m(line_id)
    GROUP BY ALL
)
SELECT *, support_count / combination_count AS support_share,
    (rank() OVER (PARTITION BY txn_id ORDER BY support_count DESC))::INT AS support_rank,
    count(*) OVER (PARTITION BY line_id) - 1 AS rival_charges
FROM support
