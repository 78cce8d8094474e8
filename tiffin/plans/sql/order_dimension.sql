-- uses: linked_orders, restaurant_versions
SELECT order_id AS order_key, final_status AS order_status, user_id, restaurant_id,
       active_from AS restaurant_active_from, restaurant_name,
       date_trunc('second', order_date) AS order_ts
FROM linked_orders JOIN restaurant_versions USING (restaurant_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY active_from <= update_ts DESC, active_from DESC) = 1
