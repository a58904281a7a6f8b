WITH members AS ${dimension_stable_keys}
SELECT
    numero_incidente,
    strftime(data_abertura, '%Y%m%d')::INTEGER AS data_sk,
    p.member_sk AS produto_sk,
    c.member_sk AS categoria_sk,
    t.member_sk AS equipe_sk,
    prioridade_num, subcategoria, item_configuracao, status, aberto_por, duracao_segundos,
    tem_incidente_pai, entrou_kpi_flag_fonte, entrou_kpi_flag_calculada, kpi_regra_divergente,
    kpi_violado_fonte, duracao_suspeita, dt_aberto, dt_resolvido, dt_encerrado, source_file
FROM ${latest_deliveries} AS d
JOIN members AS p ON p.dimension = 'produto' AND p.member = d.produto
JOIN members AS c ON c.dimension = 'categoria' AND c.member = d.categoria
JOIN members AS t ON t.dimension = 'equipe' AND t.member = d.grupo_designado
WHERE data_abertura BETWEEN DATE '2023-01-02' AND DATE '2026-01-31' AND prioridade_num IS NOT NULL
