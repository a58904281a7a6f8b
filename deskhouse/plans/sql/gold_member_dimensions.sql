SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY member NULLS FIRST)::INTEGER AS member_sk,
    member
FROM (SELECT DISTINCT dimension, member FROM ${delivered_members} WHERE NOT is_update)
