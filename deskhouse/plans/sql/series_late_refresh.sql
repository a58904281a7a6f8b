WITH old_series AS ${silver_series_product},
new_series AS (
    WITH occurrences AS (
        SELECT data_abertura AS day, produto AS segment
        FROM ${typed_deliveries}
        WHERE entrou_kpi = 'SIM'
    ), series_days AS (
        SELECT d::DATE AS day
        FROM generate_series(DATE '2023-01-02', DATE '2026-01-31', INTERVAL 1 DAY) AS days(d)
    )
    SELECT * RENAME (day AS data_abertura, segment AS produto, n AS qtd_incidentes)
    FROM ${series_features}
)
SELECT changed.*, if(old_series.qtd_incidentes IS NULL, 'inserted', 'updated') AS change_kind
FROM (SELECT * FROM new_series EXCEPT SELECT * FROM old_series) AS changed
LEFT JOIN old_series USING (data_abertura, produto)
