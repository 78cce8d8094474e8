SELECT order_id, update_ts, earlier // 513 * 513 AS page_skip,
       (earlier % 513)::INTEGER AS page_position
FROM (
    SELECT *, row_number() OVER (ORDER BY update_ts, order_id) - 1 AS earlier
    FROM (SELECT DISTINCT order_id, update_ts FROM order_feed)
    WHERE update_ts > TIMESTAMP '2022-01-01'
)
