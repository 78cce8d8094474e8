-- uses: product_history
SELECT product_id, min(active_from) AS active_from, max(active_to) AS active_to, restaurant_id,
       product_name, product_price, count(*) AS versions_merged
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY active_from) - row_number() OVER (
        PARTITION BY product_id, restaurant_id, product_name, product_price
        ORDER BY active_from) AS spell
    FROM product_history
)
GROUP BY product_id, restaurant_id, product_name, product_price, spell
