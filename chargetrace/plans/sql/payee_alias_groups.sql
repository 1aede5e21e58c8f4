WITH RECURSIVE names AS (
    SELECT payee_name, lower(regexp_replace(payee_name, '[^A-Za-z]', '', 'g')) AS name_key, count(*) AS txn_count
    FROM ledger_txns
    WHERE transfer_transaction_id IS NULL AND name_key <> ''
    GROUP BY ALL
), spellings AS (
    SELECT DISTINCT name_key FROM names
), links AS MATERIALIZED (
    SELECT a.name_key, b.name_key AS other FROM spellings a JOIN spellings b ON levenshtein(a.name_key, b.name_key) <= 1
), reach AS (
    SELECT * FROM links UNION SELECT r.name_key, l.other FROM reach r JOIN links l ON l.name_key = r.other
)
SELECT *, first(payee_name) OVER (PARTITION BY group_key ORDER BY txn_count DESC, payee_name) AS canonical_name
FROM names JOIN (SELECT name_key, min(other) AS group_key FROM reach GROUP BY ALL) USING (name_key)
