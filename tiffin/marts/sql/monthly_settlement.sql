-- uses: settlement_report
SELECT restaurant_id,
       arg_max(restaurant_name, settlement_date) AS restaurant_name,
       year(settlement_date)::INTEGER AS settlement_year,
       month(settlement_date)::INTEGER AS settlement_month,
       sum(orders_count)::BIGINT AS orders_count,
       sum(orders_total_sum)::DECIMAL(14, 2) AS orders_total_sum,
       sum(orders_bonus_payment_sum)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
       sum(orders_bonus_granted_sum)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
       sum(order_processing_fee)::DECIMAL(14, 2) AS order_processing_fee,
       sum(restaurant_reward_sum)::DECIMAL(14, 2) AS restaurant_reward_sum
FROM settlement_report
GROUP BY ALL
