SELECT
    unnest([
        'produto', 'categoria', 'subcategoria',
        'grupo_designado', 'item_configuracao', 'codigo_fechamento'
    ]) AS column_name,
    unnest([
        count(DISTINCT [produto]), count(DISTINCT [categoria]), count(DISTINCT [subcategoria]),
        count(DISTINCT [grupo_designado]), count(DISTINCT [item_configuracao]),
        count(DISTINCT [codigo_fechamento])
    ]) AS distinct_values
FROM incidents
