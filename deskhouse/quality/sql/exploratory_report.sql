WITH months AS ${kpi_rule_two_way}
SELECT
    count(*) AS total_rows,
    min(aberto) AS first_text,
    max(aberto) AS last_text,
    (SELECT count(*) FROM ${profile_duplicate_numbers}) AS duplicate_numbers,
    count(*) FILTER (aberto_por = 'Monitoramento') AS monitoring_rows,
    count(*) - count(produto) AS missing_product_rows,
    count(*) FILTER (entrou_kpi = 'SIM') AS kpi_rows,
    (SELECT coalesce(sum(flagged_not_eligible), 0)::BIGINT FROM months) AS flagged_not_eligible,
    (SELECT coalesce(sum(eligible_not_flagged), 0)::BIGINT FROM months) AS eligible_not_flagged,
    (SELECT count(*) FROM ${duration_consistency}) AS duration_mismatches,
    (SELECT coalesce(sum(row_count), 0)::BIGINT FROM ${sla_outliers_by_violation}) AS suspect_durations
FROM incidents
