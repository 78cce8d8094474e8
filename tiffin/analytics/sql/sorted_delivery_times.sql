-- uses: current_deliveries
SELECT year(order_ts) AS order_year, month(order_ts) AS order_month, hour(order_ts) AS order_hour,
       list_sort(list((epoch_us(delivery_ts) - epoch_us(order_ts)) // 1000000)) AS durations
FROM current_deliveries
WHERE delivery_ts >= order_ts
GROUP BY ALL
