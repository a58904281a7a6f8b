WITH counts AS (
    SELECT
        strftime(dt_aberto, '%Y-%m') AS ano_mes,
        item_configuracao,
        count(*) AS noise_rows,
        count(DISTINCT data_abertura) AS active_days
    FROM ${typed_history}
    WHERE aberto_por = 'Monitoramento' AND status = 'Sem Intervenção'
        AND item_configuracao IS NOT NULL AND dt_aberto IS NOT NULL
    GROUP BY ALL
)
SELECT
    ano_mes,
    row_number() OVER (PARTITION BY ano_mes ORDER BY noise_rows DESC, item_configuracao)::INTEGER
        AS noise_rank,
    item_configuracao, noise_rows, active_days,
    noise_rows / sum(noise_rows) OVER (PARTITION BY ano_mes) AS noise_share
FROM counts
QUALIFY noise_rank <= 20
