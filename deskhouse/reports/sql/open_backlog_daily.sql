-- Spells out every day on which each incident was open.
WITH spans AS (
    SELECT
        grupo_designado,
        data_abertura AS opened,
        coalesce(dt_resolvido, dt_encerrado)::DATE AS finished,
        dt_aberto + to_seconds(sla_segundos) AS due
    FROM ${latest_in_history}
    WHERE coalesce(dt_resolvido, dt_encerrado, dt_aberto) >= dt_aberto
), days AS ${calendar_days},
counts AS (
    SELECT
        day, grupo_designado,
        count(*) FILTER (opened = day) AS opened_count,
        count(*) FILTER (finished = day) AS finished_count,
        count(*) FILTER (finished IS DISTINCT FROM day) AS backlog,
        count(*) FILTER (finished IS DISTINCT FROM day AND due < day + 1) AS overdue
    FROM spans JOIN days ON day BETWEEN opened AND coalesce(finished, DATE '9999-12-31')
    GROUP BY day, grupo_designado
), grid AS (
    SELECT grupo_designado, unnest((SELECT list(day) FROM days)) AS calendar_day
    FROM (SELECT DISTINCT grupo_designado FROM spans)
)
SELECT
    calendar_day,
    grid.grupo_designado,
    coalesce(opened_count, 0) AS opened_count,
    coalesce(finished_count, 0) AS finished_count,
    coalesce(backlog, 0) AS backlog,
    coalesce(overdue, 0) AS overdue
FROM grid
LEFT JOIN counts
    ON calendar_day = day AND grid.grupo_designado IS NOT DISTINCT FROM counts.grupo_designado
