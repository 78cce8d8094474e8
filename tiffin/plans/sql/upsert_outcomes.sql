-- uses: sound_orders
SELECT fetched_at::DATE AS load_date,
       count(*) FILTER (update_ts IS NOT NULL AND stored_ts IS NULL) AS inserted,
       count(*) FILTER (update_ts > stored_ts) AS updated,
       count(*) FILTER (update_ts = stored_ts) AS rewritten,
       count(*) FILTER (update_ts < stored_ts) AS stale,
       count(*) FILTER (update_ts IS NULL) AS rejected
FROM (SELECT DISTINCT seq, fetched_at FROM order_feed)
LEFT JOIN (
    SELECT seq, update_ts, max(update_ts) OVER (
        PARTITION BY order_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_ts
    FROM (SELECT DISTINCT seq, order_id, update_ts FROM sound_orders)
) USING (seq)
GROUP BY ALL
