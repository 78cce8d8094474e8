-- uses: sound_users
WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id, translate(trim(login, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS login
    FROM sound_users
), reached (user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM logins
    UNION
    SELECT reached.user_id, sharer.user_id
    FROM reached
    JOIN logins AS own ON own.user_id = other AND own.login <> ''
    JOIN logins AS sharer ON sharer.login = own.login
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
