SELECT source, json_key,
       CASE json_type(member) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS kind,
       count(*) AS payloads, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT source, seen, unnest(json_keys(body)) AS json_key, unnest(body -> '$.*') AS member
    FROM (
        SELECT 'outbox:' || event_type AS source, event_ts AS seen,
               try_cast(event_value AS JSON) AS body
        FROM bonus_outbox
        WHERE event_type IS NOT NULL
        UNION ALL
        SELECT 'delivery', fetched_at, try_cast(payload AS JSON)
        FROM (SELECT DISTINCT * FROM delivery_feed)
    )
    WHERE json_type(body) = 'OBJECT'
)
GROUP BY ALL
