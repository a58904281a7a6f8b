SELECT
    numero, source_file, aberto, grupo_designado, prioridade,
    concat_ws(
        ',',
        CASE WHEN dt_aberto IS NULL THEN 'no_date' END,
        CASE WHEN data_abertura NOT BETWEEN '2023-01-02' AND '2025-12-31' THEN 'outside_calendar' END,
        CASE WHEN grupo_designado IS NULL THEN 'no_team' END,
        CASE WHEN prioridade_num IS NULL THEN 'no_priority' END
    ) AS reasons
FROM ${typed_history}
WHERE reasons <> ''
