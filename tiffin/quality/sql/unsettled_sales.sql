-- uses: current_items, sound_users, sound_restaurants, product_versions, bonus_lines
SELECT restaurant_id, year(order_date)::INTEGER AS order_year,
       month(order_date)::INTEGER AS order_month, cause, count(DISTINCT order_id) AS orders_count,
       count(*) AS item_count, sum(price * quantity::DECIMAL(20, 0))::DECIMAL(14, 2) AS amount
FROM (
    SELECT *, CASE
        WHEN user_id NOT IN (SELECT user_id FROM sound_users) THEN 'no_user'
        WHEN restaurant_id NOT IN (SELECT restaurant_id FROM sound_restaurants) THEN 'no_restaurant'
        WHEN product_id NOT IN (SELECT product_id FROM product_versions) THEN 'no_product'
        WHEN has_line IS NULL THEN 'no_bonus_line' END AS cause
    FROM current_items
    LEFT JOIN (SELECT DISTINCT order_id, product_id, true AS has_line FROM bonus_lines)
        USING (order_id, product_id)
    WHERE final_status = 'CLOSED'
)
WHERE cause IS NOT NULL
GROUP BY ALL
