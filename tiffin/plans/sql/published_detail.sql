-- uses: current_users, listed_couriers, restaurant_history, product_history, time_dimension
-- uses: order_dimension, delivery_dimension, sales_facts, delivery_facts
SELECT 'dm_products' AS table_name, product_id AS business_key, restaurant_id AS parent_key,
       product_name AS label, active_from AS row_ts, active_to, product_price AS amount
FROM product_history
UNION ALL SELECT 'dm_users', user_id, NULL, user_name, NULL, NULL, NULL FROM current_users
UNION ALL SELECT 'dm_couriers', courier_id, NULL, courier_name, NULL, NULL, NULL
FROM listed_couriers
UNION ALL SELECT 'dm_restaurants', restaurant_id, NULL, restaurant_name, active_from, active_to, NULL
FROM restaurant_history
UNION ALL SELECT 'dm_timestamps', order_key, NULL, NULL, ts, NULL, NULL FROM time_dimension
UNION ALL SELECT 'dm_orders', order_key, user_id, order_status, NULL, NULL, NULL
FROM order_dimension
UNION ALL SELECT 'dm_deliveries', order_key, courier_id, address, delivery_ts, NULL, tip_sum
FROM delivery_dimension
UNION ALL SELECT 'fct_product_sales', order_key, product_id, NULL, NULL, NULL, total_sum
FROM sales_facts
UNION ALL SELECT 'fct_order_delivery', order_key, courier_id, NULL, NULL, NULL, order_sum
FROM delivery_facts
