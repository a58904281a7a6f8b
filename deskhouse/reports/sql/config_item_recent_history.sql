WITH taken AS (
    SELECT *, epoch(dt_aberto)::BIGINT AS second
    FROM ${latest_in_history}
    WHERE item_configuracao IS NOT NULL AND dt_aberto IS NOT NULL
)
SELECT
    numero, item_configuracao, dt_aberto,
    second - max(second) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS seconds_since_previous,
    count(*) OVER (w RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS prior_24h,
    count(*) OVER (w RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS prior_7d,
    count(*) FILTER (entrou_kpi = 'SIM') OVER (w RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
        AS prior_kpi_7d
FROM taken
WINDOW w AS (PARTITION BY item_configuracao ORDER BY second)
