SELECT kpi_violado, count(*) AS row_count, sum(count(*)) OVER ()::BIGINT AS total_outliers
FROM ${kpi_history}
WHERE duracao_segundos > 10 * sla_segundos
GROUP BY kpi_violado
