-- uses: outbox_events
SELECT id, event_ts, route,
       CASE WHEN route NOT IN ('rejected', 'other') THEN user_id END AS user_id,
       CASE WHEN route = 'bonus_transaction' THEN order_id END AS order_id,
       CASE WHEN route = 'user_balance' THEN balance END AS balance,
       CASE WHEN route = 'user_rank' THEN rank_id END AS rank_id
FROM (
    SELECT *, CASE WHEN event_type NOT IN ('bonus_transaction', 'user_balance', 'user_rank')
                   THEN 'other'
                   WHEN user_id IS NULL
                        OR event_type = 'bonus_transaction' AND order_id IS NULL
                        OR event_type = 'user_balance' AND balance IS NULL
                        OR event_type = 'user_rank' AND rank_id IS NULL
                   THEN 'rejected' ELSE event_type END AS route
    FROM outbox_events
)
