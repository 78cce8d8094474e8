-- uses: current_orders, current_deliveries
SELECT order_id AS order_key, item_total::DECIMAL(14, 2) AS order_sum, delivery_id, courier_id,
       delivery_ts, rate, tip_sum
FROM current_orders JOIN current_deliveries USING (order_id)
WHERE final_status = 'CLOSED' AND len(order_items) > 0
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_ts DESC, delivery_id DESC) = 1
