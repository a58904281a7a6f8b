WITH runs AS (
    SELECT *, 1 AS run FROM ${latest_in_history}
    UNION ALL BY NAME
    SELECT *, 2 AS run FROM ${latest_deliveries}
), checked AS (
    SELECT
        numero,
        run,
        unnest([
            'flagged_not_eligible', 'eligible_not_flagged', 'duration_mismatch', 'suspect_duration'
        ]) AS finding,
        unnest([
            entrou_kpi_flag_fonte AND NOT entrou_kpi_flag_calculada,
            NOT entrou_kpi_flag_fonte AND entrou_kpi_flag_calculada,
            abs(
                duracao_segundos::HUGEINT
                - date_diff('second', dt_aberto, coalesce(dt_resolvido, dt_encerrado))
            ) > 60,
            duracao_suspeita
        ]) AS holds
    FROM runs
), states AS (
    SELECT
        numero,
        finding,
        CASE WHEN max(run) = 1 THEN 'cleared' WHEN min(run) = 2 THEN 'new' ELSE 'open' END
            AS finding_state
    FROM checked
    WHERE holds
    GROUP BY ALL
)
SELECT states.*, source_file, grupo_designado, strftime(dt_aberto, '%Y-%m') AS ano_mes
FROM states JOIN runs USING (numero)
WHERE run = 2
