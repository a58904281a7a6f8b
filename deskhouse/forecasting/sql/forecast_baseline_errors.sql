WITH series AS ${silver_series_product},
origins AS (SELECT *, unnest([1, 7]) AS horizon_days FROM series WHERE data_abertura >= '2025-11-01'),
errors AS (
    SELECT
        o.produto, horizon_days,
        unnest(['last_day', 'same_weekday', 'mean_7d']) AS baseline,
        unnest([o.qtd_incidentes, w.qtd_incidentes, o.media_movel_7d]) - t.qtd_incidentes AS miss
    FROM origins AS o
    JOIN series AS t ON t.produto = o.produto AND t.data_abertura = o.data_abertura + horizon_days
    JOIN series AS w ON w.produto = o.produto AND w.data_abertura = t.data_abertura - 7
)
SELECT
    produto, horizon_days, baseline,
    count(*) AS test_days, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
GROUP BY produto, horizon_days, baseline
