SELECT * EXCLUDE (source_file, landed_at) FROM incidents
UNION BY NAME
SELECT * EXCLUDE (source_file, landed_at, canal) FROM incident_updates
