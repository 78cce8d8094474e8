-- uses: current_orders, sound_orders
SELECT order_id, restaurant_id, final_status, update_ts
FROM current_orders
WHERE final_status NOT IN ('CLOSED', 'CANCELLED')
  AND update_ts < (SELECT max(order_date) FROM sound_orders) - INTERVAL 2 HOUR
