-- History and updates with the keys of the history's dimensions.
WITH members AS ${gold_member_dimensions}
SELECT
    d.*,
    strftime(data_abertura, '%Y%m%d')::INTEGER AS data_sk,
    p.member_sk AS produto_sk,
    c.member_sk AS categoria_sk,
    t.member_sk AS equipe_sk
FROM ${typed_deliveries} AS d
LEFT JOIN members AS p ON p.dimension = 'produto' AND p.member = d.produto
LEFT JOIN members AS c ON c.dimension = 'categoria' AND c.member = d.categoria
LEFT JOIN members AS t ON t.dimension = 'equipe' AND t.member = d.grupo_designado
