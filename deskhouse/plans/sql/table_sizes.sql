-- What silver and gold hold. The including statement defines series_days(day) and accepted, the
-- typed incidents that reach silver.
WITH kpi AS (SELECT * FROM accepted WHERE entrou_kpi = 'SIM'),
sizes AS (
    SELECT
        (SELECT count(*) FROM series_days) AS days,
        (SELECT count(*) FROM kpi SEMI JOIN series_days ON data_abertura = day) AS dated_kpi
)
SELECT
    'silver' AS layer, 'incidentes_tratados' AS table_name,
    count(*) AS row_count, NULL::BIGINT AS incident_count
FROM accepted
UNION ALL SELECT 'silver', 'features_calendario', days, NULL FROM sizes
UNION ALL
SELECT 'silver', 'features_series_produto', days * (SELECT count(DISTINCT produto) FROM kpi), dated_kpi
FROM sizes
UNION ALL
SELECT
    'silver', 'features_series_categoria', days * (SELECT count(DISTINCT categoria) FROM kpi), dated_kpi
FROM sizes
UNION ALL SELECT 'gold', 'dim_data', days, NULL FROM sizes
UNION ALL SELECT 'gold', 'dim_produto', count(DISTINCT produto), NULL FROM accepted
UNION ALL SELECT 'gold', 'dim_categoria', count(DISTINCT categoria), NULL FROM accepted
UNION ALL SELECT 'gold', 'dim_equipe', count(DISTINCT [grupo_designado]), NULL FROM accepted
UNION ALL
SELECT 'gold', 'dim_prioridade', count(DISTINCT (prioridade_num, prioridade_desc)), NULL FROM accepted
UNION ALL SELECT 'gold', 'fato_incidentes', count(*), NULL FROM accepted
UNION ALL
SELECT
    'gold', 'fato_incidentes_diario',
    count(DISTINCT (data_abertura, produto, categoria, prioridade_num)), count(*)
FROM kpi
