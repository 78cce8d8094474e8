-- uses: sound_orders, sound_users, sound_restaurants, sound_outbox, sound_ranks, sound_members
-- uses: sound_couriers, sound_deliveries, current_deliveries
SELECT source_table, rows_read, rows_read - sound_rows AS rows_rejected, rows_stored,
       last_id, last_ts
FROM (
    SELECT 'order_feed' AS source_table, (SELECT count(*) FROM order_feed) AS rows_read,
           count(*) AS sound_rows, count(DISTINCT order_id) AS rows_stored,
           NULL::BIGINT AS last_id, max(update_ts) AS last_ts
    FROM sound_orders
    UNION ALL
    SELECT 'user_feed', (SELECT count(*) FROM user_feed), count(*), count(DISTINCT user_id),
           NULL, max(update_ts)
    FROM sound_users
    UNION ALL
    SELECT 'restaurant_feed', (SELECT count(*) FROM restaurant_feed), count(*),
           count(DISTINCT restaurant_id), NULL, max(update_ts)
    FROM sound_restaurants
    UNION ALL
    SELECT 'bonus_outbox', (SELECT count(*) FROM bonus_outbox), count(*), count(*),
           (SELECT max(id) FROM bonus_outbox), NULL
    FROM sound_outbox
    UNION ALL
    SELECT 'bonus_ranks', (SELECT count(*) FROM bonus_ranks), count(*), count(*),
           (SELECT max(id) FROM bonus_ranks), NULL
    FROM sound_ranks
    UNION ALL
    SELECT 'bonus_users', (SELECT count(*) FROM bonus_users), count(*), count(*),
           (SELECT max(id) FROM bonus_users), NULL
    FROM sound_members
    UNION ALL
    SELECT 'courier_feed', (SELECT count(*) FROM courier_feed), count(*),
           count(DISTINCT courier_id), NULL, NULL
    FROM sound_couriers
    UNION ALL
    SELECT 'delivery_feed', (SELECT count(*) FROM delivery_feed), count(*),
           count(DISTINCT delivery_id), NULL, (SELECT max(delivery_ts) FROM current_deliveries)
    FROM sound_deliveries
)
