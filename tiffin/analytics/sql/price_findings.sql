-- uses: current_items, product_versions
SELECT * FROM (
    SELECT order_id AS order_key, item_no, items.product_id, price, product_price AS menu_price,
           CASE WHEN items.product_id NOT IN (SELECT product_id FROM product_versions)
                THEN 'unknown_product'
                WHEN product_price IS NULL THEN 'not_yet_listed'
                WHEN price > product_price THEN 'above_menu'
                WHEN price < product_price THEN 'below_menu' END AS finding
    FROM current_items AS items
    ASOF LEFT JOIN product_versions AS versions
        ON items.product_id = versions.product_id AND order_date >= active_from
    WHERE final_status = 'CLOSED'
)
WHERE finding IS NOT NULL
