WITH placed AS (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, dt_aberto) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${typed_history}
    WHERE dt_aberto IS NOT NULL
)
SELECT
    grupo_designado, window_start,
    count(*) AS row_count,
    count(*) FILTER (prioridade_num IN (1, 2, 3)) AS critical_rows,
    count(*) FILTER (entrou_kpi = 'SIM') AS kpi_rows
FROM placed
GROUP BY grupo_designado, window_start
HAVING count(*) >= 10
