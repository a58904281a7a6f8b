-- One row per delivered row and member dimension.
SELECT
    unnest(['produto', 'categoria', 'equipe']) AS dimension,
    unnest([produto, categoria, grupo_designado]) AS member,
    is_update, entrou_kpi, kpi_violado
FROM ${typed_deliveries}
