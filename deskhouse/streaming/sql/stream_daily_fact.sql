WITH counted_rows AS ${typed_history}
SELECT * FROM ${daily_measures}
