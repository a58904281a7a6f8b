SELECT DISTINCT prioridade_num, prioridade_desc, sla_segundos FROM ${typed_history}
