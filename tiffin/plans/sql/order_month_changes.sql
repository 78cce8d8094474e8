-- uses: early_orders, current_orders
SELECT order_year, order_month,
       sum(in_first)::BIGINT AS rows_before, sum(in_second)::BIGINT AS rows_after,
       sum(item_total::DECIMAL(14, 2) * in_second::INTEGER)::DECIMAL(14, 2) AS total_after,
       bool_or(in_first <> in_second) AS changed
FROM (
    SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
           order_id, item_total, count(cut) AS in_first, count(*) - count(cut) AS in_second
    FROM (
        SELECT * FROM early_orders WHERE cut = TIMESTAMP '2024-03-15'
        UNION ALL BY NAME SELECT * FROM current_orders
    )
    WHERE final_status = 'CLOSED' AND len(order_items) > 0
    GROUP BY ALL
)
GROUP BY ALL
