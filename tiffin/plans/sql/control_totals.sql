-- uses: courier_ledger, monthly_settlement
SELECT settlement_year, settlement_month,
       count(courier_id) AS couriers,
       coalesce(sum(orders_count) FILTER (courier_id IS NOT NULL), 0)::BIGINT AS delivered_orders,
       coalesce(sum(orders_total_sum) FILTER (courier_id IS NOT NULL), 0)::DECIMAL(14, 2)
           AS delivered_sum,
       coalesce(sum(courier_reward_sum), 0)::DECIMAL(14, 2) AS courier_reward_sum,
       count(restaurant_id) AS restaurants,
       coalesce(sum(orders_total_sum) FILTER (restaurant_id IS NOT NULL), 0)::DECIMAL(14, 2)
           AS settled_sum,
       coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(14, 2) AS restaurant_reward_sum
FROM (SELECT * FROM courier_ledger UNION ALL BY NAME SELECT * FROM monthly_settlement)
GROUP BY ALL
