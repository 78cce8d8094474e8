-- uses: settlement_report
SELECT * FROM (
    SELECT restaurant_id, settlement_date, unnest([
        CASE WHEN restaurant_id IS NULL OR restaurant_name IS NULL OR settlement_date IS NULL
                  OR orders_count + orders_total_sum + orders_bonus_payment_sum
                     + orders_bonus_granted_sum + order_processing_fee
                     + restaurant_reward_sum IS NULL
             THEN 'null_value' END,
        CASE WHEN length(restaurant_id) > 25 THEN 'id_length' END,
        CASE WHEN year(settlement_date) NOT BETWEEN 2022 AND 2499 THEN 'date_range' END,
        CASE WHEN restaurant_reward_sum < 0 THEN 'negative_reward' END,
        CASE WHEN least(orders_count, orders_total_sum, orders_bonus_payment_sum,
                        orders_bonus_granted_sum, order_processing_fee) < 0
             THEN 'negative_measure' END]) AS "rule",
        orders_total_sum, restaurant_reward_sum
    FROM settlement_report
)
WHERE "rule" IS NOT NULL
