-- uses: bonus_lines, outbox_events, sound_ranks
SELECT event_id, line_no, lines.user_id, lines.order_id AS order_key, rank_id, bonus_grant,
       ((product_cost - bonus_payment) * bonus_percent)::DECIMAL(14, 2) AS due_grant
FROM bonus_lines AS lines
ASOF JOIN (
    SELECT user_id, event_ts, arg_max(rank_id, id) AS rank_id FROM outbox_events
    WHERE event_type = 'user_rank' AND rank_id IS NOT NULL
    GROUP BY ALL
) AS announced ON lines.user_id = announced.user_id AND lines.event_ts > announced.event_ts
JOIN sound_ranks ON sound_ranks.id = rank_id
WHERE abs(bonus_grant - due_grant) > 0.01
