-- uses: current_orders, current_deliveries, bonus_lines
SELECT *,
       CASE WHEN stated_cost <> item_total OR delivery_sum <> item_total OR bonus_cost <> item_total
            THEN 'mismatch'
            WHEN stated_cost + delivery_sum + bonus_cost IS NULL THEN 'missing' END AS finding
FROM (
    SELECT order_id AS order_key, coalesce(item_total, 0)::DECIMAL(14, 2) AS item_total,
           cost AS stated_cost, delivery_sum, bonus_cost
    FROM current_orders
    LEFT JOIN (
        SELECT order_id, last(stated_sum ORDER BY delivery_ts, delivery_id) AS delivery_sum
        FROM current_deliveries GROUP BY ALL
    ) USING (order_id)
    LEFT JOIN (
        SELECT order_id, sum(product_cost)::DECIMAL(14, 2) AS bonus_cost
        FROM bonus_lines GROUP BY ALL
    ) USING (order_id)
    WHERE final_status = 'CLOSED'
)
WHERE finding IS NOT NULL
