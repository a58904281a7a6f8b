WITH bronze AS ${typed_deliveries},
series_days AS (
    SELECT d::DATE AS day
    FROM generate_series(DATE '2023-01-02', DATE '2026-01-31', INTERVAL 1 DAY) AS days(d)
), accepted AS (
    SELECT * FROM bronze SEMI JOIN series_days ON data_abertura = day
    WHERE grupo_designado IS NOT NULL AND prioridade_num IS NOT NULL
)
SELECT * FROM ${table_sizes}
UNION ALL SELECT 'bronze', 'incidentes', count(*), NULL FROM bronze
UNION ALL
SELECT 'silver', 'incidentes_quarentena', count(*) - (SELECT count(*) FROM accepted), NULL FROM bronze
