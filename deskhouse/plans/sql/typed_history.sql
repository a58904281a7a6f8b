SELECT * FROM ${typed_deliveries} WHERE NOT is_update
