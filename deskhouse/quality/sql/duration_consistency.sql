WITH compared AS (
    SELECT
        numero, source_file,
        duracao_segundos AS duracao_original,
        date_diff('second', dt_aberto, coalesce(dt_resolvido, dt_encerrado)) AS duracao_recalculada,
        abs(duracao_original::HUGEINT - duracao_recalculada) AS difference
    FROM ${typed_history}
)
SELECT * EXCLUDE (difference), try_cast(difference AS BIGINT) AS diff_segundos
FROM compared
WHERE difference > 60
