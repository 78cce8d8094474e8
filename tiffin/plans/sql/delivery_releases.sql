-- uses: sound_deliveries, sound_orders, sound_couriers
SELECT delivery_id, order_id, courier_id, arrived_load,
       CASE WHEN order_seen IS NOT NULL AND courier_seen IS NOT NULL THEN
           1 + (greatest(fetched_at, order_seen, courier_seen) >= TIMESTAMP '2024-02-15')::INTEGER
             + (greatest(fetched_at, order_seen, courier_seen) >= TIMESTAMP '2024-03-15')::INTEGER
       END AS released_load,
       CASE WHEN order_seen IS NULL AND courier_seen IS NULL THEN 'both'
            WHEN order_seen IS NULL THEN 'order'
            WHEN courier_seen IS NULL THEN 'courier' END AS waiting_for
FROM (
    SELECT *, 1 + (fetched_at >= TIMESTAMP '2024-02-15')::INTEGER
                + (fetched_at >= TIMESTAMP '2024-03-15')::INTEGER AS arrived_load
    FROM sound_deliveries
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY arrived_load, seq) = 1
)
LEFT JOIN (
    SELECT order_id, min(fetched_at) AS order_seen FROM sound_orders
    WHERE final_status IN ('CLOSED', 'CANCELLED') GROUP BY ALL
) USING (order_id)
LEFT JOIN (SELECT courier_id, min(fetched_at) AS courier_seen FROM sound_couriers GROUP BY ALL)
    USING (courier_id)
