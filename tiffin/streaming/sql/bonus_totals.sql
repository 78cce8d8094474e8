-- uses: bonus_lines
SELECT order_id, count(DISTINCT event_id) AS event_count, count(*) AS line_count,
       sum(bonus_payment)::DECIMAL(14, 2) AS bonus_payment,
       sum(bonus_grant)::DECIMAL(14, 2) AS bonus_grant, max(event_ts) AS last_event_ts
FROM bonus_lines
GROUP BY ALL
