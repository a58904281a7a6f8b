SELECT
    source_file,
    count(*) AS row_count,
    count(DISTINCT numero) AS distinct_numbers,
    coalesce(sum(length(descricao_resumida)), 0)::BIGINT AS description_chars
FROM incidents
GROUP BY source_file
