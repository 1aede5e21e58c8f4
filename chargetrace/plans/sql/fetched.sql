-- The transactions of good responses.
-- Uses: responses
WITH elements AS (
    SELECT response_id, owner_id, fetched_at, unnest(json_transform(listed, '[{
        "id": "VARCHAR", "date": "DATE", "amount": "BIGINT", "payee_name": "VARCHAR", "account_name": "VARCHAR",
        "category_id": "VARCHAR", "category_name": "VARCHAR", "memo": "VARCHAR", "approved": "BOOLEAN",
        "flag_color": "VARCHAR", "transfer_transaction_id": "VARCHAR", "subtransactions": [{"amount": "BIGINT"}]
    }]'), max_depth := 2)
    FROM responses
    WHERE outcome = 'good'
)
SELECT * RENAME (id AS txn_id, date AS txn_date) FROM elements
