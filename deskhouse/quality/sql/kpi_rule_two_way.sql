SELECT
    strftime(dt_aberto, '%Y-%m') AS ano_mes,
    count(*) AS row_count,
    count(*) FILTER (kpi_regra_divergente AND entrou_kpi_flag_fonte) AS flagged_not_eligible,
    count(*) FILTER (kpi_regra_divergente AND entrou_kpi_flag_calculada) AS eligible_not_flagged,
    count(*) FILTER (NOT kpi_regra_divergente) AS agreeing,
    count(*) - count(kpi_regra_divergente) AS undecided
FROM ${typed_history}
GROUP BY ano_mes
