WITH examples AS (
    SELECT *, unnest([1, 7]) AS horizon_days, unnest([target_d1, target_d7]) AS target
    FROM ${silver_series_product}
    WHERE data_abertura >= '2025-01-01'
)
SELECT
    data_abertura, produto, horizon_days,
    year(data_abertura)::INTEGER AS ano,
    month(data_abertura)::INTEGER AS mes,
    day(data_abertura)::INTEGER AS dia,
    quarter(data_abertura)::INTEGER AS trimestre,
    dayofweek(data_abertura)::INTEGER + 1 AS dia_semana_num,
    isodow(data_abertura) >= 6 AS is_fim_de_semana,
    weekofyear(data_abertura)::INTEGER AS semana_do_ano,
    qtd_incidentes, lag_1d, lag_7d, lag_14d, media_movel_7d, media_movel_14d, target,
    CASE
        WHEN data_abertura + horizon_days <= '2025-10-31' THEN 'train'
        WHEN data_abertura >= '2025-11-01' THEN 'test'
        ELSE 'gap'
    END AS split_name
FROM examples
WHERE target IS NOT NULL
