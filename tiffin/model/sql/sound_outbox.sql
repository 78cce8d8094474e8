SELECT id, event_ts, event_type, event_value FROM bonus_outbox
WHERE event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL
