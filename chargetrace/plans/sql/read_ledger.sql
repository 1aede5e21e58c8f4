-- Uses: fetched
SELECT * EXCLUDE (fetched_at, subtransactions), coalesce(len(subtransactions), 0)::INT AS split_count,
    coalesce(list_sum([part.amount FOR part IN subtransactions]), 0)::BIGINT AS split_total
FROM fetched
