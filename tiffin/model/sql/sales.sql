-- uses: linked_orders, current_items, bonus_lines, product_versions
SELECT items.*, lines.bonus_payment, lines.bonus_grant,
       versions.active_from, versions.restaurant_id, versions.restaurant_name
FROM (
    SELECT order_id, product_id, order_date, update_ts, sum(quantity)::BIGINT AS units,
           max(price) AS price, sum(price * quantity::DECIMAL(20, 0))::DECIMAL(14, 2) AS total_sum
    FROM current_items
    WHERE final_status = 'CLOSED' AND order_id IN (SELECT order_id FROM linked_orders)
    GROUP BY ALL
) AS items
JOIN (
    SELECT order_id, product_id, sum(bonus_payment)::DECIMAL(14, 2) AS bonus_payment,
           sum(bonus_grant)::DECIMAL(14, 2) AS bonus_grant
    FROM bonus_lines
    GROUP BY ALL
) AS lines USING (order_id, product_id)
JOIN product_versions AS versions USING (product_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY versions.active_from <= items.update_ts DESC, versions.active_from DESC) = 1
