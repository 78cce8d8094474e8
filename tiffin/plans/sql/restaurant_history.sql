-- uses: restaurant_versions
SELECT restaurant_id, restaurant_name, active_from,
       lead(active_from, 1, TIMESTAMP '2099-12-31')
           OVER (PARTITION BY restaurant_id ORDER BY active_from) AS active_to
FROM restaurant_versions
