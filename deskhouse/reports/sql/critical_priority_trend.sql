WITH counts AS (
    SELECT (data_abertura - DATE '2023-01-02') // 7 AS week, produto, prioridade_num, count(*) AS n
    FROM ${kpi_history}
    WHERE prioridade_num IN (2, 3) AND data_abertura BETWEEN '2023-01-02' AND '2025-12-28'
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(156)) AS week FROM (SELECT DISTINCT produto, prioridade_num FROM counts)
), dense AS (
    SELECT grid.*, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (produto, prioridade_num, week)
), compared AS (
    SELECT
        *,
        (lag(n, 1) OVER w + lag(n, 2) OVER w + lag(n, 3) OVER w + lag(n, 4) OVER w) / 4 AS prior_mean,
        coalesce(n > lag(n) OVER w, false) AS rose
    FROM dense
    WINDOW w AS (PARTITION BY produto, prioridade_num ORDER BY week)
), runs AS (
    SELECT *, count(*) FILTER (NOT rose) OVER (PARTITION BY produto, prioridade_num ORDER BY week) AS run
    FROM compared
)
SELECT
    DATE '2023-01-02' + 7 * week::INTEGER AS week_start,
    produto, prioridade_num,
    n AS qtd_incidentes,
    prior_mean,
    n / nullif(prior_mean, 0) AS growth,
    row_number() OVER (PARTITION BY produto, prioridade_num, run ORDER BY week)::INTEGER - 1
        AS rising_weeks
FROM runs
