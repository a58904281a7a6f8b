WITH marked AS (
    SELECT *, aberto_por = 'Monitoramento' AND status = 'Sem Intervenção' AS is_noise
    FROM ${typed_history}
)
SELECT
    day AS data_abertura,
    count(numero) AS total_rows,
    count(*) FILTER (aberto_por = 'Monitoramento') AS monitoring_rows,
    count(*) FILTER (is_noise) AS noise_rows,
    count(*) FILTER (entrou_kpi = 'SIM') AS kpi_rows,
    count(DISTINCT item_configuracao) FILTER (is_noise) AS noisy_items,
    noise_rows / nullif(total_rows, 0) AS noise_share
FROM ${calendar_days} LEFT JOIN marked ON marked.data_abertura = day
GROUP BY day
