-- uses: current_orders
SELECT order_id, seq AS source_seq, update_ts, final_status, restaurant_id, user_id,
       item_total::DECIMAL(14, 2) AS item_total
FROM current_orders
