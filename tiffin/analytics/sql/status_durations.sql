-- uses: current_orders
SELECT restaurant_id, from_status, to_status, count(*) AS transitions,
       sum(duration)::BIGINT AS total_seconds,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
       max(duration) AS max_seconds
FROM (
    SELECT restaurant_id, lag(status_id) OVER timeline AS from_status, status_id AS to_status,
           (epoch_us(dttm) - epoch_us(lag(dttm) OVER timeline)) // 1000000 AS duration
    FROM (
        SELECT order_id, restaurant_id, entry.status_id, min(entry.dttm) AS dttm
        FROM (SELECT order_id, restaurant_id, unnest(statuses) AS entry FROM current_orders)
        WHERE entry.status_id IS NOT NULL AND entry.dttm IS NOT NULL
        GROUP BY ALL
    )
    WINDOW timeline AS (PARTITION BY order_id ORDER BY dttm, status_id)
)
WHERE from_status IS NOT NULL
GROUP BY ALL
