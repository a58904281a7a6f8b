WITH runs AS (
    SELECT
        unnest([1, 4]) AS run_number,
        count(*) AS row_count, count(DISTINCT numero) AS distinct_numbers, false AS has_canal
    FROM incidents
    UNION ALL
    SELECT unnest([2, 3]), count(*), count(DISTINCT numero), true
    FROM (SELECT numero FROM incidents UNION ALL SELECT numero FROM incident_updates)
)
SELECT run_number, run_number = 4 AS was_reset, * EXCLUDE (run_number) FROM runs
