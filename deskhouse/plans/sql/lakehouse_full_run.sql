WITH accepted AS (
    SELECT
        aberto::DATE AS data_abertura,
        coalesce(produto, 'NAO_CLASSIFICADO') AS produto,
        coalesce(categoria, 'NAO_CLASSIFICADO') AS categoria,
        try_cast(regexp_extract(prioridade, '^[0-9]') AS INTEGER) AS prioridade_num,
        trim(regexp_extract(prioridade, '(?s)-(.*)', 1), ' ') AS prioridade_desc,
        grupo_designado,
        entrou_kpi
    FROM incident_sheet_rows
), series_days AS ${calendar_days}
SELECT * EXCLUDE (orphan_rows) FROM ${gated_table_sizes}
UNION ALL SELECT 'bronze', 'incidentes', true, count(*), NULL FROM incident_sheet_rows
