WITH stored AS (
    SELECT
        unnest([1, 2, 3]) AS column_position,
        unnest(['numero_incidente', 'produto', 'aberto']) AS column_name,
        count(*) AS row_count,
        unnest([count(numero), count(produto), count(aberto)]) AS filled_rows
    FROM incidents
    WHERE entrou_kpi = 'SIM'
)
SELECT unnest(['managed', 'external']) AS storage_mode, * FROM stored
