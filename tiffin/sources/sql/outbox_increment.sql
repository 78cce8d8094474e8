SELECT id, event_ts, event_type, event_value, (SELECT max(id) FROM bonus_outbox) AS next_cursor
FROM bonus_outbox
WHERE (id > (SELECT max(id) FROM bonus_outbox WHERE event_ts < TIMESTAMP '2024-01-15')) IS NOT FALSE
