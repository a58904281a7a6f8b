-- The including statement defines occurrences(day, segment) and series_days(day).
WITH counts AS (
    SELECT day, segment, count(*) AS n FROM occurrences GROUP BY ALL
), grid AS (
    SELECT segment, unnest((SELECT list(day) FROM series_days)) AS day
    FROM (SELECT DISTINCT segment FROM occurrences)
), dense AS (
    SELECT grid.day, grid.segment, coalesce(n, 0) AS n
    FROM grid
    LEFT JOIN counts ON grid.day = counts.day AND grid.segment IS NOT DISTINCT FROM counts.segment
)
SELECT
    *,
    lag(n, 1) OVER w AS lag_1d,
    lag(n, 7) OVER w AS lag_7d,
    lag(n, 14) OVER w AS lag_14d,
    round(avg(n) OVER (w ROWS 6 PRECEDING), 2) AS media_movel_7d,
    round(avg(n) OVER (w ROWS 13 PRECEDING), 2) AS media_movel_14d,
    lead(n, 1) OVER w AS target_d1,
    lead(n, 7) OVER w AS target_d7
FROM dense
WINDOW w AS (PARTITION BY segment ORDER BY day)
