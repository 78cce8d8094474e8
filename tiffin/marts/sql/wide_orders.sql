-- uses: order_dimension, current_users, delivery_facts, listed_couriers, sales_facts
SELECT order_key, order_status, order_dimension.order_ts, restaurant_name, user_name, courier_name,
       order_sum, rate, tip_sum, count(product_id) AS products,
       coalesce(sum(total_sum), 0)::DECIMAL(14, 2) AS sales_sum,
       coalesce(sum(bonus_payment), 0)::DECIMAL(14, 2) AS bonus_payment
FROM order_dimension
JOIN current_users USING (user_id)
LEFT JOIN delivery_facts USING (order_key)
LEFT JOIN listed_couriers USING (courier_id)
LEFT JOIN sales_facts USING (order_key)
GROUP BY ALL
