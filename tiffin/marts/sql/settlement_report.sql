-- uses: sales
SELECT restaurant_id,
       arg_max(restaurant_name, active_from) AS restaurant_name,
       order_date::DATE AS settlement_date,
       count(DISTINCT order_id) AS orders_count,
       sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
       (sum(total_sum) * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       (sum(total_sum) * 0.75 - sum(bonus_payment))::DECIMAL(14, 2) AS restaurant_reward_sum
FROM sales
GROUP BY ALL
