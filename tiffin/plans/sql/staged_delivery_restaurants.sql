SELECT body ->> '_id' AS restaurant_id, arg_max(body ->> 'name', seq) AS restaurant_name
FROM (SELECT seq, try_cast(payload AS JSON) AS body FROM delivery_restaurant_feed)
WHERE (body ->> '_id') IS NOT NULL AND (body ->> 'name') IS NOT NULL
GROUP BY ALL
