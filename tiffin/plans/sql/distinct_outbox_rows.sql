SELECT min(id) AS id, event_ts, event_type, event_value, count(*) AS copies
FROM bonus_outbox
GROUP BY ALL
