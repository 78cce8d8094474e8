-- uses: outbox_events
SELECT user_id, balance, event_ts AS reported_at FROM outbox_events
WHERE event_type = 'user_balance' AND user_id IS NOT NULL AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
