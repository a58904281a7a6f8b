WITH counts AS (
    SELECT
        data_abertura,
        count(*) AS total_rows,
        count(*) FILTER (entrou_kpi_flag_fonte) AS kpi_rows
    FROM ${typed_history}
    WHERE data_abertura IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(DATE '2023-01-02', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
        AS data_abertura
)
SELECT
    data_abertura,
    year(data_abertura)::INTEGER AS ano,
    month(data_abertura)::INTEGER AS mes,
    day(data_abertura)::INTEGER AS dia,
    quarter(data_abertura)::INTEGER AS trimestre,
    (dayofweek(data_abertura) + 1)::INTEGER AS dia_semana_num,
    dayname(data_abertura) AS dia_semana_nome,
    isodow(data_abertura) > 5 AS is_fim_de_semana,
    weekofyear(data_abertura)::INTEGER AS semana_do_ano,
    coalesce(total_rows, 0) AS total_rows,
    coalesce(kpi_rows, 0) AS kpi_rows
FROM days LEFT JOIN counts USING (data_abertura)
