SELECT
    row_number() OVER (ORDER BY item_configuracao NULLS FIRST) AS item_sk,
    item_configuracao,
    count(*) AS row_count
FROM incidents
GROUP BY item_configuracao
