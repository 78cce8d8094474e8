SELECT source_table, load_date, count(*) AS row_count, cursor_before, cursor_after,
       count(*) FILTER (update_ts IS NULL OR update_ts <= cursor_before) AS skipped_rows
FROM (
    SELECT *,
           max(update_ts) OVER (PARTITION BY source_table ORDER BY load_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS cursor_before,
           max(update_ts) OVER (PARTITION BY source_table ORDER BY load_date) AS cursor_after
    FROM (
        SELECT 'order_feed' AS source_table, seq, fetched_at::DATE AS load_date, update_ts
        FROM order_feed
        UNION SELECT 'restaurant_feed', seq, fetched_at::DATE, update_ts FROM restaurant_feed
        UNION SELECT 'user_feed', seq, fetched_at::DATE, update_ts FROM user_feed
    )
)
GROUP BY ALL
