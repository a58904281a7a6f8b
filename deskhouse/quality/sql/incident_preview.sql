SELECT row_number() OVER (ORDER BY numero, source_file)::INTEGER AS row_position, * EXCLUDE (landed_at)
FROM incidents
QUALIFY row_position <= 10
