WITH versions AS ${incident_change_history}
SELECT
    earlier.grupo_designado AS from_team,
    later.grupo_designado AS to_team,
    count(*) AS handovers,
    count(DISTINCT later.numero) AS incidents
FROM versions AS earlier
JOIN versions AS later
    ON later.numero = earlier.numero AND later.version_number = earlier.version_number + 1
WHERE later.grupo_designado IS DISTINCT FROM earlier.grupo_designado
GROUP BY ALL
