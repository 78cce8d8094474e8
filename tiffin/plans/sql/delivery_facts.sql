-- uses: delivery_dimension, linked_orders
SELECT order_key, delivery_id, restaurant_id, courier_id,
       date_trunc('second', order_date) AS order_ts, rate,
       item_total::DECIMAL(14, 2) AS order_sum, tip_sum
FROM delivery_dimension JOIN linked_orders ON order_id = order_key
WHERE final_status = 'CLOSED' AND len(order_items) > 0
