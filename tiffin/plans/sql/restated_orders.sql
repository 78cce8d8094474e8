-- uses: early_orders, sound_restaurants
SELECT order_key, restaurant_id, earlier.start AS old_active_from, later.start AS new_active_from,
       earlier.name AS old_name, later.name AS new_name
FROM (
    SELECT order_key, restaurant_id, max(candidate) FILTER (is_early) AS earlier,
           max(candidate) AS later
    FROM (
        SELECT order_id AS order_key, restaurant_id, document.fetched_at < cut AS is_early,
               {in_force: document.update_ts <= early_orders.update_ts, start: document.update_ts,
                seq: document.seq, name: document.name} AS candidate
        FROM early_orders JOIN sound_restaurants AS document USING (restaurant_id)
        WHERE cut = TIMESTAMP '2024-02-15' AND final_status IN ('CLOSED', 'CANCELLED')
    )
    GROUP BY ALL
)
WHERE old_active_from <> new_active_from OR old_name <> new_name
