SELECT seq, fetched_at, payload, body ->> '_id' AS courier_id, body ->> 'name' AS courier_name
FROM (SELECT *, try_cast(payload AS JSON) AS body FROM courier_feed)
WHERE courier_id IS NOT NULL AND courier_name IS NOT NULL
