WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY numero ORDER BY landed_at, source_file, is_update) = 1
            AS is_first
    FROM ${typed_deliveries}
), landings AS (
    SELECT DISTINCT landed_at AS landing FROM ranked
), judged AS (
    SELECT
        *,
        EXISTS (SELECT 1 FROM landings WHERE dt_encerrado < landing AND landing < landed_at) AS is_late
    FROM ranked
)
SELECT
    source_file,
    count(*) AS row_count,
    count(DISTINCT numero) AS distinct_numbers,
    count(*) FILTER (is_first) AS first_deliveries,
    distinct_numbers - first_deliveries AS redeliveries,
    count(*) FILTER (is_first AND is_late) AS late_deliveries
FROM judged
GROUP BY source_file
