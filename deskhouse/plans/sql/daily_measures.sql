-- The including statement defines counted_rows, typed incidents.
SELECT
    data_abertura, produto, categoria, prioridade_num,
    count(*) AS qtd_incidentes,
    count(*) FILTER (kpi_violado = 'SIM') AS qtd_kpi_violado,
    (
        sign(sum(duracao_segundos))
        * ((abs(sum(duracao_segundos)) * 100 // count(duracao_segundos) + 5) // 10)
    )::DOUBLE / 10 AS duracao_media_segundos
FROM counted_rows
WHERE entrou_kpi = 'SIM'
GROUP BY data_abertura, produto, categoria, prioridade_num
