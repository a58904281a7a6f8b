WITH names AS (
    SELECT [
        'prioridade', 'produto', 'categoria', 'grupo_designado', 'item_configuracao', 'aberto_por',
        'status'
    ] AS listed
), cells AS (
    SELECT
        unnest((SELECT listed FROM names)) AS column_name,
        unnest([
            prioridade, produto, categoria, grupo_designado, item_configuracao, aberto_por, status
        ]) AS raw,
        is_new
    FROM (
        SELECT *, false AS is_new FROM incidents
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM incident_updates
    )
), shares AS (
    SELECT
        column_name, raw,
        coalesce(raw = 'nan', true)::INTEGER AS is_missing,
        count(*) FILTER (NOT is_new) AS old_rows,
        count(*) FILTER (is_new) AS new_rows,
        old_rows / (SELECT nullif(count(*), 0) FROM incidents) AS old_share,
        new_rows / (SELECT nullif(count(*), 0) FROM incident_updates) AS new_share
    FROM cells
    GROUP BY column_name, raw
)
SELECT
    column_name,
    100 * sum(old_share * is_missing) AS old_missing_pct,
    100 * sum(new_share * is_missing) AS new_missing_pct,
    count(raw) FILTER (old_rows = 0) AS added_values,
    count(raw) FILTER (new_rows = 0) AS absent_values,
    sum(abs(old_share - new_share)) / 2 AS distance
FROM (SELECT unnest(listed) AS column_name FROM names) LEFT JOIN shares USING (column_name)
GROUP BY column_name
