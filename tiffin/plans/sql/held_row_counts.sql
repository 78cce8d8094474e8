-- uses: current_orders, linked_orders, current_items, sound_users, sound_restaurants
-- uses: current_deliveries, listed_couriers, product_versions, bonus_lines
SELECT held_table, concat_ws(' and ', first_need, second_need) AS waiting_for, count(*) AS row_count
FROM (
    SELECT 'held_orders' AS held_table,
           CASE WHEN user_id NOT IN (SELECT user_id FROM sound_users) THEN 'user' END AS first_need,
           CASE WHEN restaurant_id NOT IN (SELECT restaurant_id FROM sound_restaurants)
                THEN 'restaurant' END AS second_need
    FROM current_orders
    WHERE final_status IN ('CLOSED', 'CANCELLED')
    UNION ALL
    SELECT 'held_deliveries',
           CASE WHEN order_id NOT IN (SELECT order_id FROM linked_orders) THEN 'order' END,
           CASE WHEN courier_id NOT IN (SELECT courier_id FROM listed_couriers) THEN 'courier' END
    FROM current_deliveries
    UNION ALL
    SELECT 'held_items',
           CASE WHEN product_id NOT IN (SELECT product_id FROM product_versions) THEN 'product' END,
           CASE WHEN has_line IS NULL THEN 'bonus_line' END
    FROM (
        SELECT DISTINCT order_id, product_id FROM current_items
        WHERE final_status = 'CLOSED' AND order_id IN (SELECT order_id FROM linked_orders)
    )
    LEFT JOIN (SELECT DISTINCT order_id, product_id, true AS has_line FROM bonus_lines)
        USING (order_id, product_id)
)
WHERE first_need IS NOT NULL OR second_need IS NOT NULL
GROUP BY ALL
