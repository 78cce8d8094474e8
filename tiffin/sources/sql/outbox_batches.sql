SELECT batch_no, lag(max(id)) OVER (ORDER BY batch_no) AS after_id, min(id) AS first_id,
       max(id) AS last_id, count(*) AS row_count, max(event_ts) AS last_event_ts
FROM (SELECT *, (row_number() OVER (ORDER BY id) + 999) // 1000 AS batch_no FROM bonus_outbox)
GROUP BY batch_no
