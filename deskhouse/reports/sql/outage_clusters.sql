-- Passes the least number along the links until no incident hears of a lesser one.
WITH RECURSIVE nodes AS (SELECT * FROM ${latest_in_history}),
timed AS (
    SELECT *, date_diff('second', lag(dt_aberto) OVER w, dt_aberto) <= 1800 AS continues
    FROM nodes
    WHERE item_configuracao IS NOT NULL
    WINDOW w AS (PARTITION BY item_configuracao ORDER BY dt_aberto, numero)
),
links(a, b) AS (
    SELECT numero, incidente_pai FROM nodes WHERE incidente_pai IN (SELECT numero FROM nodes)
    UNION ALL
    SELECT numero, last_value(if(continues, NULL, numero) IGNORE NULLS) OVER w
    FROM timed
    WINDOW w AS (PARTITION BY item_configuracao ORDER BY dt_aberto, numero)
),
neighbours(a, b) AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
labels(numero, cluster_id) USING KEY (numero) AS (
    SELECT numero, numero FROM nodes
    UNION ALL
    SELECT neighbours.b, min(changed.cluster_id)
    FROM labels AS changed
    JOIN neighbours ON neighbours.a = changed.numero
    JOIN recurring.labels AS known ON known.numero = neighbours.b
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY neighbours.b
)
SELECT
    cluster_id,
    count(*) AS incident_count,
    count(DISTINCT item_configuracao) AS item_count,
    count(*) FILTER (entrou_kpi = 'SIM') AS kpi_count,
    min(dt_aberto) AS first_opened,
    max(dt_aberto) AS last_opened
FROM nodes JOIN labels USING (numero)
GROUP BY cluster_id
HAVING count(*) > 1
