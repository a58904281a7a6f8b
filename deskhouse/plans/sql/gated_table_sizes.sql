-- The table sizes, with the daily fact withheld if any accepted row lies outside the calendar.
WITH sized AS (
    SELECT *, (SELECT count(*) FROM accepted ANTI JOIN series_days ON data_abertura = day) AS orphans
    FROM ${table_sizes}
), gated AS (
    SELECT *, orphans = 0 OR table_name <> 'fato_incidentes_diario' AS written FROM sized
)
SELECT
    layer, table_name, written,
    if(written, row_count, NULL) AS row_count,
    if(written, incident_count, NULL) AS incident_count,
    if(table_name = 'fato_incidentes', orphans, NULL) AS orphan_rows
FROM gated
