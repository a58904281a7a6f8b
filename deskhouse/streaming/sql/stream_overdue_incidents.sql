WITH late AS (
    SELECT
        numero, grupo_designado, prioridade_num, dt_aberto,
        (SELECT epoch_us(max(landed_at)) FROM ${typed_deliveries})
            - epoch_us(dt_aberto + to_seconds(sla_segundos)) AS microseconds
    FROM ${latest_deliveries}
    WHERE entrou_kpi = 'SIM' AND resolvido IS NULL AND encerrado IS NULL
)
SELECT * EXCLUDE (microseconds), microseconds // 1000000 AS overdue_seconds
FROM late
WHERE microseconds > 0
