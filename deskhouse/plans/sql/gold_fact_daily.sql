WITH counted_rows AS (
    SELECT * REPLACE (data_sk AS data_abertura, produto_sk AS produto, categoria_sk AS categoria)
    FROM ${keyed_deliveries}
    WHERE NOT is_update
)
SELECT * RENAME (data_abertura AS data_sk, produto AS produto_sk, categoria AS categoria_sk)
FROM ${daily_measures}
