-- uses: sales
SELECT restaurant_id, order_year, order_month, row_number() OVER (
           PARTITION BY restaurant_id, order_year, order_month
           ORDER BY revenue DESC, product_id)::INTEGER AS place,
       product_id, units, revenue
FROM (
    SELECT restaurant_id, year(order_date)::INTEGER AS order_year,
           month(order_date)::INTEGER AS order_month, product_id, sum(units)::BIGINT AS units,
           sum(total_sum)::DECIMAL(14, 2) AS revenue
    FROM sales
    GROUP BY ALL
)
QUALIFY place <= 5
