-- uses: sales
SELECT order_id AS order_key, product_id, active_from AS product_active_from, restaurant_id,
       units AS "count", price, total_sum, bonus_payment, bonus_grant
FROM sales
