-- The responses that are quarantined.
-- Uses: responses
SELECT response_id, owner_id, outcome FROM responses WHERE outcome <> 'good'
