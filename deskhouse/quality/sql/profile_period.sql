SELECT
    count(*) AS total_rows,
    min(aberto) AS first_text,
    max(aberto) AS last_text,
    min(dt_aberto) AS first_opened,
    max(dt_aberto) AS last_opened,
    (max(data_abertura) - min(data_abertura) + 1)::INTEGER AS calendar_days,
    count(*) - count(dt_aberto) AS undated_rows
FROM ${typed_history}
