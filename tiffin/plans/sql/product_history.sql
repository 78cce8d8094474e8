-- uses: product_versions
SELECT product_id, restaurant_id, product_name, product_price, active_from,
       lead(active_from, 1, TIMESTAMP '2099-12-31')
           OVER (PARTITION BY product_id ORDER BY active_from) AS active_to
FROM product_versions
