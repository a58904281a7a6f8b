WITH alerts AS (
    SELECT
        item_configuracao, dt_aberto, status,
        date_diff('second', lag(dt_aberto) OVER w, dt_aberto) AS pause
    FROM ${typed_history}
    WHERE aberto_por = 'Monitoramento' AND item_configuracao IS NOT NULL AND dt_aberto IS NOT NULL
    WINDOW w AS (PARTITION BY item_configuracao ORDER BY dt_aberto)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800) OVER (PARTITION BY item_configuracao ORDER BY dt_aberto) AS storm
    FROM alerts
)
SELECT
    item_configuracao,
    min(dt_aberto) AS first_opened,
    max(dt_aberto) AS last_opened,
    count(*) AS alert_rows,
    count(*) FILTER (status = 'Sem Intervenção') AS untouched_rows
FROM numbered
GROUP BY item_configuracao, storm
HAVING count(*) >= 3
