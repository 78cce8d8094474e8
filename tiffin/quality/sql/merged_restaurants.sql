-- uses: restaurant_versions, staged_delivery_restaurants
SELECT restaurant_name, first(restaurant_id ORDER BY origin, restaurant_id) AS restaurant_id,
       count(*) FILTER (origin = 1) AS order_system_rows,
       count(*) FILTER (origin = 2) AS delivery_system_rows
FROM (
    SELECT restaurant_id, arg_max(restaurant_name, active_from) AS restaurant_name, 1 AS origin
    FROM restaurant_versions
    GROUP BY restaurant_id
    UNION ALL SELECT restaurant_id, restaurant_name, 2 FROM staged_delivery_restaurants
)
GROUP BY restaurant_name
