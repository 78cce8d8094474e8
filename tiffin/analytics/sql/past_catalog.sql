-- uses: product_versions, restaurant_versions
SELECT product_id, product_name, product_price, restaurant_id, restaurants.restaurant_name,
       products.active_from, product_id IN coalesce([entry._id FOR entry IN menu], []) AS on_menu
FROM (
    SELECT * FROM product_versions WHERE active_from <= TIMESTAMP '2024-02-15'
    QUALIFY active_from = max(active_from) OVER (PARTITION BY product_id)
) AS products
JOIN (
    SELECT * FROM restaurant_versions WHERE active_from <= TIMESTAMP '2024-02-15'
    QUALIFY active_from = max(active_from) OVER (PARTITION BY restaurant_id)
) AS restaurants USING (restaurant_id)
