-- uses: delivery_facts, listed_couriers
SELECT *, [0.05, 0.07, 0.08, 0.10][tier] AS share, [100, 150, 175, 200][tier] AS minimum,
       (((200 * points + ratings) // (2 * ratings))::INTEGER * 0.01)::DECIMAL(3, 2) AS rate_avg
FROM (
    SELECT *, year(order_ts)::INTEGER AS settlement_year,
           month(order_ts)::INTEGER AS settlement_month,
           sum(rate) OVER courier_month AS points, count(*) OVER courier_month AS ratings,
           CASE WHEN 10 * points < 40 * ratings THEN 1
                WHEN 10 * points < 45 * ratings THEN 2
                WHEN 10 * points < 49 * ratings THEN 3 ELSE 4 END AS tier
    FROM delivery_facts JOIN listed_couriers USING (courier_id)
    WINDOW courier_month AS (PARTITION BY courier_id, date_trunc('month', order_ts))
)
