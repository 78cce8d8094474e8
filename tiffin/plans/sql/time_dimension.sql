-- uses: current_orders
SELECT order_id AS order_key, date_trunc('second', order_date) AS ts,
       year(order_date)::INTEGER AS "year", month(order_date)::INTEGER AS "month",
       day(order_date)::INTEGER AS "day", strftime(order_date, '%H:%M:%S') AS "time",
       order_date::DATE AS "date"
FROM current_orders
WHERE final_status IN ('CLOSED', 'CANCELLED')
