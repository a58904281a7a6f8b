SELECT
    numero_incidente, prioridade_num, prioridade_desc, produto, categoria, subcategoria,
    grupo_designado, item_configuracao, dt_aberto, dt_resolvido, dt_encerrado, data_abertura,
    duracao_segundos, sla_segundos, codigo_fechamento, descricao_resumida, solucao, aberto_por,
    tem_incidente_pai, status, entrou_kpi_flag_fonte, entrou_kpi_flag_calculada,
    kpi_regra_divergente, kpi_violado_fonte, duracao_suspeita
FROM ${typed_history}
