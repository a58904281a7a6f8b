WITH wide AS (
    SELECT
        count(*) AS total_rows,
        count(*) - count(nullif(COLUMNS(* EXCLUDE (source_file, landed_at)), 'nan'))
    FROM incidents
)
SELECT column_name, missing_rows, total_rows, 100 * missing_rows / nullif(total_rows, 0) AS missing_pct
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE missing_rows)
