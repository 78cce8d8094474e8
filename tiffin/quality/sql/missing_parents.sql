-- uses: current_items, current_deliveries, bonus_lines, sound_members, sound_users
-- uses: product_versions, sound_couriers
SELECT check_name, missing_key, count(*) AS child_rows
FROM (
    SELECT 'order_user' AS check_name, user_id AS missing_key
    FROM current_orders ANTI JOIN sound_users USING (user_id)
    UNION ALL SELECT 'order_restaurant', restaurant_id
    FROM current_orders ANTI JOIN sound_restaurants USING (restaurant_id)
    UNION ALL SELECT 'item_product', product_id
    FROM current_items ANTI JOIN product_versions USING (product_id)
    UNION ALL SELECT 'delivery_order', order_id
    FROM current_deliveries ANTI JOIN sound_orders USING (order_id)
    UNION ALL SELECT 'delivery_courier', courier_id
    FROM current_deliveries ANTI JOIN sound_couriers USING (courier_id)
    UNION ALL SELECT 'bonus_order', order_id
    FROM bonus_lines ANTI JOIN sound_orders USING (order_id)
    UNION ALL SELECT 'member_user', order_user_id
    FROM sound_members ANTI JOIN sound_users ON user_id = order_user_id
)
GROUP BY ALL
