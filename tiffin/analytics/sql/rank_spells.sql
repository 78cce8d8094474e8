-- uses: outbox_events
SELECT user_id, event_ts AS active_from,
       lead(event_ts, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY user_id ORDER BY event_ts)
           AS active_to,
       rank_id, rank_name
FROM (
    SELECT * FROM (
        SELECT * FROM outbox_events
        WHERE event_type = 'user_rank' AND user_id IS NOT NULL AND rank_id IS NOT NULL
          AND event_ts < TIMESTAMP '2099-12-31'
        QUALIFY id = max(id) OVER (PARTITION BY user_id, event_ts)
    )
    QUALIFY rank_id IS DISTINCT FROM lag(rank_id) OVER (PARTITION BY user_id ORDER BY event_ts)
)
