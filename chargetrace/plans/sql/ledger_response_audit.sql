-- Uses: responses
SELECT response_id, owner_id, fetched_at, deliveries, outcome,
    if(outcome = 'good', json_array_length(listed), NULL)::BIGINT AS txn_count,
    (SELECT arg_min(g.response_id, (g.fetched_at, g.response_id))
        FROM responses g
        WHERE g.owner_id = r.owner_id AND g.outcome = 'good' AND r.outcome <> 'good'
            AND (g.fetched_at, g.response_id) > (r.fetched_at, r.response_id)) AS recovered_by
FROM responses r
