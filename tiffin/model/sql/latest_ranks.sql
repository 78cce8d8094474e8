-- uses: outbox_events
SELECT user_id, rank_id, event_ts AS rank_ts, id AS event_id FROM outbox_events
WHERE event_type = 'user_rank' AND user_id IS NOT NULL AND rank_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
