-- uses: current_users, latest_balances, latest_ranks, sound_ranks
SELECT profiles.*, name AS rank_name
FROM (
    SELECT users.user_id, user_login, count(members.id) AS memberships,
           sum(balance)::DECIMAL(14, 2) AS balance,
           first(rank_id ORDER BY rank_ts DESC NULLS LAST, event_id DESC) AS rank_id
    FROM current_users AS users
    LEFT JOIN bonus_users AS members ON order_user_id = users.user_id
    LEFT JOIN latest_balances ON latest_balances.user_id = members.id
    LEFT JOIN latest_ranks ON latest_ranks.user_id = members.id
    GROUP BY ALL
) AS profiles
LEFT JOIN sound_ranks ON id = rank_id
