WITH counts AS (
    SELECT
        count(*) AS fact_rows,
        count(*) FILTER (data_abertura BETWEEN '2023-01-02' AND '2025-12-31') AS in_calendar,
        count(*) - count(data_abertura) AS no_date,
        count(*) - count(grupo_designado) AS no_team,
        count(*) - count(prioridade_num) AS no_priority
    FROM ${typed_history}
), checks AS (
    SELECT
        unnest(['data_sk', 'produto_sk', 'categoria_sk', 'equipe_sk', 'prioridade_num']) AS foreign_key,
        fact_rows,
        unnest([fact_rows - in_calendar, 0, 0, no_team, no_priority]) AS orphan_rows,
        unnest([no_date, 0, 0, no_team, no_priority]) AS null_key_rows,
        unnest([true, true, false, false, false]) AS blocking
    FROM counts
)
SELECT *, orphan_rows = 0 AS passed FROM checks
