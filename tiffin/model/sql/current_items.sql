-- uses: current_orders
SELECT * EXCLUDE (item), item.id AS product_id, item.name AS product_name, item.price, item.quantity
FROM (
    SELECT order_id, final_status, order_date, update_ts, restaurant_id, user_id,
           (generate_subscripts(order_items, 1) - 1)::INTEGER AS item_no,
           unnest(order_items) AS item
    FROM current_orders
)
