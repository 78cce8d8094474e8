-- uses: current_orders
SELECT restaurant_id, coalesce(order_month, 'all') AS period, count(*) AS orders_count,
       count(DISTINCT user_id) AS users
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM current_orders)
WHERE final_status = 'CLOSED'
GROUP BY restaurant_id, ROLLUP (order_month)
