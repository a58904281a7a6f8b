WITH occurrences AS (
    SELECT data_abertura AS day, {'team': grupo_designado, 'priority': prioridade_num} AS segment
    FROM ${kpi_history}
), series_days AS ${calendar_days}
SELECT
    day AS data_abertura,
    segment.team AS grupo_designado,
    segment.priority AS prioridade_num,
    n AS qtd_incidentes,
    * EXCLUDE (day, segment, n)
FROM ${series_features}
