SELECT * EXCLUDE (landed_at), if(landed_at < '2025-10-01', 1, 2) AS ingest_run FROM incidents
