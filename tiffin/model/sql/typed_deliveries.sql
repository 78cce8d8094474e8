SELECT seq, fetched_at, payload, body,
       body ->> 'order_id' AS order_id,
       body ->> 'delivery_id' AS delivery_id,
       body ->> 'courier_id' AS courier_id,
       body ->> 'address' AS address,
       try_cast(regexp_extract(body ->> 'order_ts',
           '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1)
           AS TIMESTAMP) AS order_ts,
       try_cast(regexp_extract(body ->> 'delivery_ts',
           '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1)
           AS TIMESTAMP) AS delivery_ts,
       try_cast(regexp_extract(body ->> 'rate', '^-?\d+$') AS INTEGER) AS rate,
       try_cast(regexp_extract(body ->> 'sum', '^-?\d+(\.\d+)?$') AS DECIMAL(14, 2)) AS stated_sum,
       try_cast(regexp_extract(body ->> 'tip_sum', '^-?\d+(\.\d+)?$') AS DECIMAL(14, 2)) AS tip_sum
FROM (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                   THEN try_cast(payload AS JSON) END AS body
    FROM delivery_feed
)
