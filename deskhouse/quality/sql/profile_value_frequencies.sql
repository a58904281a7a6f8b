WITH cells AS (
    SELECT unnest(['prioridade', 'status']) AS column_name, unnest([prioridade, status]) AS raw_value
    FROM incidents
)
SELECT
    column_name, raw_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value NULLS FIRST)::INTEGER
        AS frequency_rank
FROM cells
GROUP BY column_name, raw_value
