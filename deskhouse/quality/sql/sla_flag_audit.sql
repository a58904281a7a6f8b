SELECT
    grupo_designado, prioridade_num,
    count(*) AS kpi_rows,
    count(*) FILTER (sla_segundos IS NOT NULL AND duracao_segundos IS NOT NULL) AS measurable_rows,
    count(*) FILTER (duracao_segundos > sla_segundos) AS overrun_rows,
    count(*) FILTER (duracao_segundos > sla_segundos AND kpi_violado IS DISTINCT FROM 'SIM')
        AS unflagged_overruns,
    count(*) FILTER (duracao_segundos <= sla_segundos AND kpi_violado = 'SIM') AS flagged_within_sla,
    (measurable_rows - overrun_rows) / nullif(measurable_rows, 0) AS attainment
FROM ${kpi_history}
GROUP BY grupo_designado, prioridade_num
