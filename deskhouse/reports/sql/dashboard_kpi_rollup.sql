WITH dated AS (
    SELECT
        year(data_abertura)::INTEGER AS ano,
        quarter(data_abertura)::INTEGER AS trimestre,
        month(data_abertura)::INTEGER AS mes,
        produto, kpi_violado
    FROM ${kpi_history}
    WHERE data_abertura BETWEEN '2023-01-02' AND '2025-12-31'
), totals AS (
    SELECT
        CASE grouping(ano, trimestre, mes)
            WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
        END AS period_level,
        ano, trimestre, mes, produto,
        count(*) AS qtd_incidentes,
        count(*) FILTER (kpi_violado = 'SIM') AS qtd_kpi_violado
    FROM dated
    GROUP BY ROLLUP (ano, trimestre, mes), ROLLUP (produto)
    HAVING count(*) > 0
)
SELECT
    *,
    qtd_kpi_violado / qtd_incidentes AS violation_rate,
    qtd_incidentes / sum(if(produto IS NULL, qtd_incidentes, 0)) OVER (PARTITION BY ano, trimestre, mes)
        AS volume_share
FROM totals
