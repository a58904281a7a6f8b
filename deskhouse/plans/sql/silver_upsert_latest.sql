SELECT
    numero_incidente, prioridade_num, produto, categoria, grupo_designado, dt_aberto, dt_resolvido,
    dt_encerrado, duracao_segundos, status, entrou_kpi_flag_fonte, kpi_violado_fonte, canal,
    source_file,
    CASE
        WHEN numero NOT IN (SELECT numero FROM incidents) THEN 'inserted'
        WHEN is_update THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM ${latest_deliveries}
