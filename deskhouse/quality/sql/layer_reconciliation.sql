SELECT
    strftime(dt_aberto, '%Y-%m') AS ano_mes,
    count(*) AS silver_rows,
    count(*) AS fact_rows,
    count(*) FILTER (entrou_kpi = 'SIM') AS kpi_rows,
    count(*) FILTER (entrou_kpi = 'SIM' AND data_abertura BETWEEN '2023-01-02' AND '2025-12-31')
        AS series_total,
    kpi_rows AS daily_total,
    kpi_rows = series_total AS balanced
FROM ${typed_history}
GROUP BY ano_mes
