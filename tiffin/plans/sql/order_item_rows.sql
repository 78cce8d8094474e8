-- uses: current_items
SELECT order_id AS order_key, item_no, restaurant_id, user_id,
       date_trunc('second', order_date) AS order_ts, product_id, product_name, price, quantity
FROM current_items
