-- uses: current_orders
SELECT restaurant_id, order_date::DATE AS order_day, count(*) AS orders_count
FROM current_orders
WHERE final_status = 'CLOSED'
GROUP BY ALL
