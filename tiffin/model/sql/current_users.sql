-- uses: sound_users
SELECT user_id, name AS user_name, login AS user_login FROM sound_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_ts DESC, seq DESC) = 1
