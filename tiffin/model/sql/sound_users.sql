SELECT * FROM user_feed WHERE name IS NOT NULL AND login IS NOT NULL AND update_ts IS NOT NULL
