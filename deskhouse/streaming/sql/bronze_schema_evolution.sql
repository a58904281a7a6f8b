SELECT * EXCLUDE (source_file, landed_at), NULL::VARCHAR AS canal, source_file, 1 AS ingest_run
FROM incidents
UNION ALL BY NAME
SELECT * EXCLUDE (landed_at), 2 AS ingest_run FROM incident_updates
