-- uses: sound_outbox
SELECT id, event_ts, event_type, copies, body,
       try_cast(regexp_extract(body ->> 'user_id', '^-?\d+$') AS BIGINT) AS user_id,
       body ->> 'order_id' AS order_id,
       try_cast(regexp_extract(body ->> 'balance', '^-?\d+(\.\d+)?$') AS DECIMAL(14, 2)) AS balance,
       try_cast(regexp_extract(body ->> 'rank_id', '^-?\d+$') AS BIGINT) AS rank_id,
       body ->> 'rank_name' AS rank_name
FROM (
    SELECT min(id) AS id, event_ts, event_type, count(*) AS copies,
           try_cast(event_value AS JSON) AS body
    FROM sound_outbox
    GROUP BY event_ts, event_type, event_value
)
