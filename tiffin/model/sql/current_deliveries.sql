-- uses: sound_deliveries
SELECT * FROM sound_deliveries
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY seq DESC) = 1
