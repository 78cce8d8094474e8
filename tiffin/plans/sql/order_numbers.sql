SELECT order_key, first_load, id, CASE WHEN first_load = 1 THEN id END AS id_after_first_load
FROM (
    SELECT *, row_number() OVER (ORDER BY first_load, order_key) AS id
    FROM (
        SELECT order_id AS order_key,
               CASE WHEN min(fetched_at) < TIMESTAMP '2024-02-15' THEN 1 ELSE 2 END AS first_load
        FROM order_feed
        GROUP BY order_id
    )
)
