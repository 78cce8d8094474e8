-- uses: current_deliveries
SELECT delivery_id AS object_id, payload AS object_value, delivery_ts, seq AS source_seq
FROM current_deliveries
