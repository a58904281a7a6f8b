WITH baselines AS (
    SELECT
        data_abertura, produto, qtd_incidentes,
        sum(qtd_incidentes) OVER w AS total,
        28 * qtd_incidentes - total AS excess,
        28 * sum(qtd_incidentes * qtd_incidentes) OVER w - total * total AS spread,
        avg(qtd_incidentes) OVER w AS baseline_mean,
        stddev_pop(qtd_incidentes) OVER w AS baseline_sd
    FROM ${silver_series_product}
    WINDOW w AS (PARTITION BY produto ORDER BY data_abertura ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT
    * EXCLUDE (total, excess, spread),
    if(spread > 0, (qtd_incidentes - baseline_mean) / baseline_sd, NULL) AS z_score
FROM baselines
WHERE year(data_abertura) = 2025 AND qtd_incidentes >= 3 AND excess > 0 AND excess * excess > 9 * spread
