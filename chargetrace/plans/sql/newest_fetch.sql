-- The transactions of each owner's newest good response.
-- Uses: responses, fetched
SELECT * FROM fetched WHERE response_id IN (
    SELECT arg_max(response_id, (fetched_at, response_id)) FROM responses WHERE outcome = 'good' GROUP BY owner_id)
