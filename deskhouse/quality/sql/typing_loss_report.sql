WITH names AS (
    SELECT unnest(['prioridade', 'aberto', 'resolvido', 'encerrado', 'duracao']) AS column_name
), cells AS (
    SELECT
        unnest(['prioridade', 'aberto', 'resolvido', 'encerrado', 'duracao']) AS column_name,
        unnest([prioridade, aberto, resolvido, encerrado, duracao]) AS raw,
        unnest([
            prioridade_num IS NULL, dt_aberto IS NULL, dt_resolvido IS NULL, dt_encerrado IS NULL,
            duracao_segundos IS NULL
        ]) AS is_lost
    FROM ${typed_history}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, raw) AS uses FROM cells WHERE raw IS NOT NULL
)
SELECT
    column_name,
    count(raw) AS filled_rows,
    count(*) FILTER (is_lost) AS lost_rows,
    100 * lost_rows / nullif(filled_rows, 0) AS lost_pct,
    first(raw ORDER BY uses DESC, raw) FILTER (is_lost) AS commonest_lost
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name
