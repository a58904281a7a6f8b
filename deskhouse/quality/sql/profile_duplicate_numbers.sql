WITH versions AS (
    SELECT numero, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM incidents)
    GROUP BY numero
)
SELECT numero, count(*) AS row_count, count(DISTINCT source_file) AS file_count, version_count
FROM incidents JOIN versions USING (numero)
GROUP BY numero, version_count
HAVING count(*) > 1
