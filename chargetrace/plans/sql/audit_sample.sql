-- Uses: memo_outcomes
SELECT date_trunc('month', txn_date)::DATE AS month_start, outcome,
    (row_number() OVER (stratum ORDER BY sha256(txn_id)))::INT AS sample_no, owner_id, txn_id, amount,
    count(*) OVER stratum AS stratum_size
FROM memo_outcomes
WINDOW stratum AS (PARTITION BY date_trunc('month', txn_date), outcome)
QUALIFY sample_no <= 50
