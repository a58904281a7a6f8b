SELECT * FROM ${typed_history} WHERE entrou_kpi = 'SIM'
