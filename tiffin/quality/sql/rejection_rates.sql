-- uses: order_rejections, user_and_restaurant_rejections, delivery_problems
WITH list_entries AS (
    SELECT 'courier_feed' AS source_table, seq, fetched_at, try_cast(payload AS JSON) AS body
    FROM courier_feed
    UNION ALL SELECT 'delivery_restaurant_feed', seq, fetched_at, try_cast(payload AS JSON)
    FROM delivery_restaurant_feed
), reasons AS (
    SELECT source_table, seq, reason FROM user_and_restaurant_rejections
    UNION SELECT 'order_feed', seq, reason FROM order_rejections
    UNION SELECT 'delivery_feed', seq, field || ':' || problem FROM delivery_problems
    UNION SELECT source_table, seq, unnest(CASE WHEN json_type(body) = 'OBJECT' THEN [
        CASE WHEN (body ->> '_id') IS NULL THEN '_id:missing' END,
        CASE WHEN (body ->> 'name') IS NULL THEN 'name:missing' END] ELSE ['payload:malformed'] END)
    FROM list_entries
), feed_rows AS (
    SELECT source_table, seq, fetched_at::DATE AS load_date,
           count(*) OVER (PARTITION BY source_table, fetched_at::DATE) AS rows_read
    FROM (
        SELECT source_table, seq, fetched_at FROM list_entries
        UNION ALL SELECT 'order_feed', seq, fetched_at FROM order_feed
        UNION ALL SELECT 'user_feed', seq, fetched_at FROM user_feed
        UNION ALL SELECT 'restaurant_feed', seq, fetched_at FROM restaurant_feed
        UNION ALL SELECT 'delivery_feed', seq, fetched_at FROM delivery_feed
    )
)
SELECT source_table, load_date, reason, count(*) AS rows_rejected, rows_read
FROM feed_rows JOIN reasons USING (source_table, seq)
WHERE reason IS NOT NULL
GROUP BY ALL
