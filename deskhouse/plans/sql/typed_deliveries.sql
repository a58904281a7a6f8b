-- History and updates with raw and typed columns side by side.
WITH deliveries AS (
    SELECT *, false AS is_update FROM incidents
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM incident_updates
), parsed AS (
    SELECT
        * REPLACE (
            coalesce(produto, 'NAO_CLASSIFICADO') AS produto,
            coalesce(categoria, 'NAO_CLASSIFICADO') AS categoria
        ),
        ' *([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
            AS time_form
    FROM deliveries
), typed AS (
    SELECT
        * EXCLUDE (time_form),
        numero AS numero_incidente,
        try_cast(regexp_extract(prioridade, '^[0-9]') AS INTEGER) AS prioridade_num,
        trim(regexp_extract(prioridade, '(?s)-(.*)', 1), ' ') AS prioridade_desc,
        if(regexp_full_match(aberto, time_form), try_cast(trim(aberto) AS TIMESTAMP), NULL)
            AS dt_aberto,
        if(regexp_full_match(resolvido, time_form), try_cast(trim(resolvido) AS TIMESTAMP), NULL)
            AS dt_resolvido,
        if(regexp_full_match(encerrado, time_form), try_cast(trim(encerrado) AS TIMESTAMP), NULL)
            AS dt_encerrado,
        if(regexp_full_match(duracao, ' *[+-]?\d+ *'), try_cast(duracao AS BIGINT), NULL)
            AS duracao_segundos,
        incidente_pai IS NOT NULL AS tem_incidente_pai,
        entrou_kpi = 'SIM' AS entrou_kpi_flag_fonte,
        kpi_violado = 'SIM' AS kpi_violado_fonte
    FROM parsed
), ruled AS (
    SELECT
        *,
        dt_aberto::DATE AS data_abertura,
        3600 * CASE prioridade_num
            WHEN 1 THEN 4 WHEN 2 THEN 4 WHEN 3 THEN 12 WHEN 4 THEN 24 WHEN 5 THEN 96
        END AS sla_segundos,
        prioridade_num BETWEEN 1 AND 3 AND NOT tem_incidente_pai AND status <> 'Sem Intervenção'
            AS entrou_kpi_flag_calculada
    FROM typed
)
SELECT
    *,
    entrou_kpi_flag_fonte <> entrou_kpi_flag_calculada AS kpi_regra_divergente,
    entrou_kpi_flag_fonte AND duracao_segundos > 10 * sla_segundos AS duracao_suspeita
FROM ruled
