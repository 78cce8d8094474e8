-- uses: sound_orders
SELECT * FROM sound_orders
JOIN (VALUES (TIMESTAMP '2024-02-15'), (TIMESTAMP '2024-03-15')) AS cuts (cut) ON fetched_at < cut
QUALIFY row_number() OVER (PARTITION BY cut, order_id ORDER BY update_ts DESC, seq DESC) = 1
