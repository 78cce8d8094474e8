-- uses: current_deliveries, listed_couriers, linked_orders
SELECT order_id AS order_key, delivery_id, courier_id, address, delivery_ts, rate, tip_sum
FROM current_deliveries
WHERE courier_id IN (SELECT courier_id FROM listed_couriers)
  AND order_id IN (SELECT order_id FROM linked_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_ts DESC, delivery_id DESC) = 1
