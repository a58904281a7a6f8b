SELECT * FROM ${typed_history}
QUALIFY row_number() OVER (PARTITION BY numero ORDER BY landed_at DESC, source_file DESC) = 1
