-- uses: typed_deliveries
SELECT seq, 'payload' AS field, 'malformed' AS problem FROM typed_deliveries WHERE body IS NULL
UNION
SELECT seq, field,
       CASE WHEN (body ->> field) IS NULL THEN 'missing'
            WHEN in_range IS NULL THEN 'unreadable' ELSE 'out_of_range' END
FROM (
    SELECT seq, body,
           unnest(['order_id', 'delivery_id', 'courier_id', 'address', 'order_ts', 'sum',
                   'delivery_ts', 'rate', 'tip_sum']) AS field,
           unnest([order_id = order_id, delivery_id = delivery_id, courier_id = courier_id,
                   address = address, order_ts = order_ts, stated_sum = stated_sum,
                   year(delivery_ts) BETWEEN 2022 AND 2499, rate BETWEEN 1 AND 5,
                   tip_sum >= 0]) AS in_range
    FROM typed_deliveries
    WHERE body IS NOT NULL
)
WHERE in_range IS NOT TRUE
