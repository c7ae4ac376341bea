SELECT * REPLACE (
    coalesce(trunc(registered), 0)::BIGINT AS registered,
    coalesce(trunc(completed), 0)::BIGINT AS completed
)
FROM ${record_numbers}
