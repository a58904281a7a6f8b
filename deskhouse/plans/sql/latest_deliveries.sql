SELECT * FROM ${typed_deliveries}
QUALIFY row_number() OVER (
    PARTITION BY numero ORDER BY landed_at DESC, source_file DESC, is_update DESC
) = 1
