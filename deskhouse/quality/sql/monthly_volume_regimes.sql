WITH months AS (SELECT strftime(dt_aberto, '%Y-%m') AS ano_mes, * FROM ${typed_history}),
labelled AS (
    SELECT 'total' AS series, ano_mes FROM months WHERE ano_mes >= '2025-08'
    UNION ALL
    SELECT 'monitoring', ano_mes FROM months WHERE ano_mes >= '2025-08' AND aberto_por = 'Monitoramento'
    UNION ALL
    SELECT 'kpi', ano_mes FROM months WHERE ano_mes >= '2025-01' AND entrou_kpi = 'SIM'
    UNION ALL
    SELECT 'kpi_ramp', ano_mes FROM months WHERE ano_mes < '2025-01' AND entrou_kpi = 'SIM'
)
SELECT series, ano_mes, count(*) AS row_count FROM labelled GROUP BY ALL
