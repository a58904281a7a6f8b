WITH counts AS (
    SELECT dimension, member, count(*) AS kpi_rows, count(*) FILTER (kpi_violado = 'SIM') AS violated_rows
    FROM ${delivered_members}
    WHERE NOT is_update AND entrou_kpi = 'SIM'
    GROUP BY dimension, member
)
SELECT
    *,
    violated_rows / kpi_rows AS violation_rate,
    row_number() OVER w::INTEGER AS risk_rank,
    sum(violated_rows) OVER w / nullif(sum(violated_rows) OVER (PARTITION BY dimension), 0)
        AS cumulative_share
FROM counts
WINDOW w AS (PARTITION BY dimension ORDER BY violated_rows DESC, member NULLS FIRST)
