WITH arrivals AS (
    SELECT *, [status, grupo_designado, prioridade, produto] AS state
    FROM (
        SELECT *, false AS is_update FROM incidents
        UNION ALL BY NAME
        SELECT *, true AS is_update FROM incident_updates
    )
    QUALIFY row_number() OVER (
        PARTITION BY numero, landed_at ORDER BY source_file DESC, is_update DESC
    ) = 1
), starts AS (
    SELECT * FROM arrivals
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY numero ORDER BY landed_at)
)
SELECT
    numero,
    row_number() OVER w::INTEGER AS version_number,
    status, grupo_designado, prioridade, produto,
    landed_at AS valid_from,
    lead(landed_at) OVER w AS valid_to,
    lead(landed_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY numero ORDER BY landed_at)
