-- uses: sound_restaurants
SELECT restaurant_id, name AS restaurant_name, update_ts AS active_from, seq, menu
FROM sound_restaurants
QUALIFY row_number() OVER (PARTITION BY restaurant_id, update_ts ORDER BY seq DESC) = 1
