-- Walks down from the roots and from the missing parents. What is never reached hangs on a cycle.
WITH RECURSIVE nodes AS (SELECT numero, incidente_pai FROM ${latest_in_history}),
reached(numero, root_numero, depth) AS (
    SELECT numero, if(incidente_pai IS NULL, numero, NULL), 0
    FROM nodes
    WHERE incidente_pai IS NULL OR incidente_pai NOT IN (SELECT numero FROM nodes)
    UNION ALL
    SELECT nodes.numero, root_numero, depth + 1
    FROM reached JOIN nodes ON nodes.incidente_pai = reached.numero
)
SELECT
    numero,
    CASE
        WHEN reached.depth IS NULL THEN 'cycle'
        WHEN root_numero IS NULL THEN 'dangling'
        WHEN reached.depth = 0 THEN 'root'
        ELSE 'child'
    END AS outcome,
    root_numero,
    if(root_numero IS NULL, NULL, reached.depth) AS depth,
    if(root_numero IS NULL, NULL, count(*) OVER (PARTITION BY root_numero)) AS family_size
FROM nodes LEFT JOIN reached USING (numero)
