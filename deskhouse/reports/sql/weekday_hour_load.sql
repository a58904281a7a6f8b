WITH counts AS (
    SELECT grupo_designado, 24 * dayofweek(dt_aberto) + hour(dt_aberto) AS slot, count(*) AS n
    FROM ${kpi_history}
    WHERE year(dt_aberto) = 2025
    GROUP BY ALL
), grid AS (
    SELECT grupo_designado, sum(n) AS total, unnest(range(168)) AS slot
    FROM counts
    GROUP BY grupo_designado
)
SELECT
    grid.grupo_designado,
    (grid.slot // 24 + 1)::INTEGER AS dia_semana_num,
    (grid.slot % 24)::INTEGER AS hour_of_day,
    coalesce(n, 0) AS qtd_incidentes,
    qtd_incidentes / if(dia_semana_num = 4, 53, 52) AS mean_per_day,
    qtd_incidentes / total AS team_share
FROM grid
LEFT JOIN counts
    ON grid.slot = counts.slot AND grid.grupo_designado IS NOT DISTINCT FROM counts.grupo_designado
