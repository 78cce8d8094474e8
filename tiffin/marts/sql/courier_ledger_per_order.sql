-- uses: rated_deliveries
SELECT courier_id, courier_name, settlement_year, settlement_month,
       count(*) AS orders_count,
       sum(order_sum)::DECIMAL(14, 2) AS orders_total_sum,
       rate_avg,
       (sum(order_sum) * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       sum(greatest(order_sum * share, minimum))::DECIMAL(14, 2) AS courier_order_sum,
       sum(tip_sum)::DECIMAL(14, 2) AS courier_tips_sum,
       sum(greatest(order_sum * share, minimum) + tip_sum * 0.95)::DECIMAL(14, 2)
           AS courier_reward_sum
FROM rated_deliveries
GROUP BY ALL
