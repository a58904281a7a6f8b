WITH occurrences AS (SELECT data_abertura AS day, produto AS segment FROM ${kpi_history}),
series_days AS ${calendar_days}
SELECT * RENAME (day AS data_abertura, segment AS produto, n AS qtd_incidentes)
FROM ${series_features}
