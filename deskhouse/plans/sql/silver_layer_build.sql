SELECT 'incidentes_tratados' AS table_name, count(*) AS row_count, NULL::BIGINT AS incident_count
FROM incidents
UNION ALL
SELECT 'features_calendario', count(*), NULL FROM ${calendar_days}
UNION ALL
SELECT 'features_series_produto', count(*), coalesce(sum(qtd_incidentes), 0)::BIGINT
FROM ${silver_series_product}
UNION ALL
SELECT 'features_series_categoria', count(*), coalesce(sum(qtd_incidentes), 0)::BIGINT
FROM ${silver_series_category}
