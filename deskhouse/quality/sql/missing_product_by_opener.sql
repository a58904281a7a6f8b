SELECT aberto_por, count(*) AS total, count(*) - count(produto) AS produto_nulo
FROM incidents
GROUP BY aberto_por
