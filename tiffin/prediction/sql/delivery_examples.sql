-- uses: current_deliveries, current_orders
SELECT delivery_id, courier_id, restaurant_id, rate, order_ts, delivery_ts,
       (epoch_us(delivery_ts) - epoch_us(order_ts)) / 60e6 AS minutes
FROM current_deliveries JOIN current_orders USING (order_id)
