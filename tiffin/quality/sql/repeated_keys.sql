-- uses: current_deliveries, sound_members, sound_ranks, menu_entries, current_items
SELECT check_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'delivery_order' AS check_name, order_id AS key_value FROM current_deliveries
    UNION ALL SELECT 'bonus_user', order_user_id FROM sound_members
    UNION ALL SELECT 'rank_name', name FROM sound_ranks
    UNION ALL SELECT 'order_product', order_id || '/' || product_id FROM current_items
    UNION ALL
    SELECT 'menu_product', product_id
    FROM menu_entries
    JOIN (
        SELECT restaurant_id, max(active_from) AS active_from FROM restaurant_versions GROUP BY ALL
    ) USING (restaurant_id, active_from)
)
GROUP BY ALL
HAVING count(*) > 1
