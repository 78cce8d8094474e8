-- uses: outbox_events
SELECT user_id, year(first_day)::INTEGER AS balance_year,
       month(first_day)::INTEGER AS balance_month, balance, event_ts AS reported_at
FROM outbox_events
JOIN generate_series(DATE '2023-12-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS months (first_day)
    ON event_ts < first_day + INTERVAL 1 MONTH
WHERE event_type = 'user_balance' AND user_id IS NOT NULL AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, first_day ORDER BY event_ts DESC, id DESC) = 1
