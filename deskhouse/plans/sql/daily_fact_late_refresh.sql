WITH counted_rows AS ${latest_deliveries}
SELECT * FROM ${daily_measures}
