-- uses: outbox_events
SELECT * EXCLUDE (line),
       line ->> 'product_id' AS product_id,
       try_cast(regexp_extract(line ->> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
       try_cast(regexp_extract(line ->> 'product_cost', '^-?\d+(\.\d+)?$') AS DECIMAL(14, 2))
           AS product_cost,
       try_cast(regexp_extract(line ->> 'bonus_payment', '^-?\d+(\.\d+)?$') AS DECIMAL(14, 2))
           AS bonus_payment,
       try_cast(regexp_extract(line ->> 'bonus_grant', '^-?\d+(\.\d+)?$') AS DECIMAL(14, 2))
           AS bonus_grant
FROM (
    SELECT id AS event_id, event_ts, copies, user_id, order_id,
           (generate_subscripts(body -> '$.product_payments[*]', 1) - 1)::INTEGER AS line_no,
           unnest(body -> '$.product_payments[*]') AS line
    FROM outbox_events
    WHERE event_type = 'bonus_transaction' AND order_id IS NOT NULL
)
WHERE product_id IS NOT NULL AND bonus_payment >= 0 AND bonus_grant >= 0
