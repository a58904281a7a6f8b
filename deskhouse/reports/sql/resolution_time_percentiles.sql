WITH sorted AS (
    SELECT
        produto, prioridade_num,
        count(*) AS n,
        list(duracao_segundos ORDER BY duracao_segundos) AS durations,
        avg(duracao_segundos) AS mean_seconds
    FROM ${typed_history}
    WHERE duracao_segundos >= 0
    GROUP BY produto, prioridade_num
)
SELECT
    produto, prioridade_num,
    n AS row_count,
    durations[(50 * n + 99) // 100] AS p50_seconds,
    durations[(90 * n + 99) // 100] AS p90_seconds,
    durations[(99 * n + 99) // 100] AS p99_seconds,
    durations[n] AS max_seconds,
    mean_seconds
FROM sorted
