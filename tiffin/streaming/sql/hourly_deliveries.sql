-- uses: current_deliveries
SELECT date_trunc('hour', delivery_ts) AS hour_start, count(*) AS deliveries,
       count(DISTINCT courier_id) AS couriers, count(*) FILTER (rate <= 3) AS low_ratings,
       (((200 * sum(rate) + count(*)) // (2 * count(*)))::INTEGER * 0.01)::DECIMAL(3, 2)
           AS rate_avg,
       sum(tip_sum)::DECIMAL(14, 2) AS tips_sum
FROM current_deliveries
GROUP BY ALL
