-- uses: rated_deliveries, courier_ledger
SELECT restaurant_id, settlement_year, settlement_month, count(*) AS orders_count,
       sum(order_sum)::DECIMAL(14, 2) AS orders_total_sum,
       (sum(order_sum) * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       (sum(tip_sum) * 0.05)::DECIMAL(14, 2) AS tip_fee,
       sum(cost) AS courier_cost, order_processing_fee + tip_fee - courier_cost AS margin
FROM (
    SELECT restaurant_id, settlement_year, settlement_month, order_sum, tip_sum,
           courier_order_sum
               * if(orders_total_sum = 0, 1 / orders_count, order_sum / orders_total_sum) AS cost
    FROM rated_deliveries JOIN courier_ledger USING (courier_id, settlement_year, settlement_month)
)
GROUP BY restaurant_id, settlement_year, settlement_month
