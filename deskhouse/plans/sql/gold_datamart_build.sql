WITH accepted AS ${typed_history}, series_days AS ${calendar_days}
SELECT table_name, written, row_count, orphan_rows FROM ${gated_table_sizes} WHERE layer = 'gold'
