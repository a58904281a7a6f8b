WITH openings AS (
    SELECT DISTINCT numero, incidente_pai, dt_aberto
    FROM ${typed_history}
    WHERE dt_aberto IS NOT NULL
)
SELECT
    child.numero AS child_numero,
    parent.numero AS parent_numero,
    min(date_diff('second', parent.dt_aberto, child.dt_aberto)) AS delay_seconds
FROM openings AS child
ASOF JOIN openings AS parent
    ON child.incidente_pai = parent.numero AND child.dt_aberto >= parent.dt_aberto
WHERE child.numero <> parent.numero
GROUP BY child_numero, parent_numero
HAVING delay_seconds <= 86400
