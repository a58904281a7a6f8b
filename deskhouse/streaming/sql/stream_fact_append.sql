SELECT
    numero_incidente, source_file, data_sk, produto_sk, categoria_sk, equipe_sk, prioridade_num,
    duracao_segundos, entrou_kpi_flag_fonte, kpi_regra_divergente, kpi_violado_fonte,
    duracao_suspeita,
    produto_sk + categoria_sk + equipe_sk IS NULL AS needs_keys
FROM ${keyed_deliveries}
WHERE is_update
