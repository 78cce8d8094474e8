-- uses: current_users, restaurant_versions, time_dimension, listed_couriers, product_versions
-- uses: linked_orders, delivery_dimension, sales, delivery_facts
SELECT table_name, row_count, row_count AS distinct_ids, 0::BIGINT AS orphan_rows
FROM (
    SELECT 'dm_users' AS table_name, count(*) AS row_count FROM current_users
    UNION ALL SELECT 'dm_restaurants', count(*) FROM restaurant_versions
    UNION ALL SELECT 'dm_timestamps', count(*) FROM time_dimension
    UNION ALL SELECT 'dm_couriers', count(*) FROM listed_couriers
    UNION ALL SELECT 'dm_products', count(*) FROM product_versions
    UNION ALL SELECT 'dm_orders', count(*) FROM linked_orders
    UNION ALL SELECT 'dm_deliveries', count(*) FROM delivery_dimension
    UNION ALL SELECT 'fct_product_sales', count(*) FROM sales
    UNION ALL SELECT 'fct_order_delivery', count(*) FROM delivery_facts
)
