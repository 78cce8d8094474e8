-- uses: courier_ledger, settlement_report
SELECT 'dm_courier_ledger' AS mart, count(*) AS row_count,
       coalesce(sum(orders_count), 0)::BIGINT AS orders_count,
       coalesce(sum(orders_total_sum), 0)::DECIMAL(14, 2) AS orders_total_sum,
       coalesce(sum(courier_reward_sum), 0)::DECIMAL(14, 2) AS reward_sum
FROM courier_ledger
UNION ALL
SELECT 'dm_settlement_report', count(*), coalesce(sum(orders_count), 0)::BIGINT,
       coalesce(sum(orders_total_sum), 0)::DECIMAL(14, 2),
       coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(14, 2)
FROM settlement_report
