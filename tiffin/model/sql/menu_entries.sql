-- uses: restaurant_versions
SELECT * EXCLUDE (entry),
       entry._id AS product_id, entry.name AS product_name, entry.price AS product_price
FROM (
    SELECT * EXCLUDE (menu), generate_subscripts(menu, 1) AS entry_no, unnest(menu) AS entry
    FROM restaurant_versions
)
