-- uses: sound_orders
SELECT * FROM sound_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_ts DESC, seq DESC) = 1
