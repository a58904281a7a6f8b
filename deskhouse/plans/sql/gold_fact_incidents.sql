SELECT
    numero_incidente, data_sk, produto_sk, categoria_sk, equipe_sk, prioridade_num, subcategoria,
    item_configuracao, status, aberto_por, duracao_segundos, tem_incidente_pai,
    entrou_kpi_flag_fonte, entrou_kpi_flag_calculada, kpi_regra_divergente, kpi_violado_fonte,
    duracao_suspeita, dt_aberto, dt_resolvido, dt_encerrado
FROM ${keyed_deliveries}
WHERE NOT is_update
