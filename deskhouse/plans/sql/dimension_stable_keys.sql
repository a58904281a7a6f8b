SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY is_new, member NULLS FIRST)::INTEGER
        AS member_sk,
    member,
    is_new
FROM (SELECT dimension, member, bool_and(is_update) AS is_new FROM ${delivered_members} GROUP BY ALL)
