-- uses: sales, bonus_lines, monthly_settlement
WITH replayed AS (
    SELECT order_id, product_id, sum(bonus_payment * copies) AS paid,
           sum(bonus_grant * copies) AS granted
    FROM bonus_lines
    GROUP BY ALL
), daily AS (
    SELECT restaurant_id, order_date::DATE AS settlement_date,
           arg_max(restaurant_name, active_from) AS restaurant_name,
           count(DISTINCT order_id) AS orders_count, sum(total_sum) AS total,
           sum(paid) AS paid, sum(granted) AS granted
    FROM sales JOIN replayed USING (order_id, product_id)
    GROUP BY ALL
), actual AS (
    SELECT restaurant_id, arg_max(restaurant_name, settlement_date),
           year(settlement_date)::INTEGER, month(settlement_date)::INTEGER,
           sum(orders_count)::BIGINT, sum(total)::DECIMAL(14, 2), sum(paid)::DECIMAL(14, 2),
           sum(granted)::DECIMAL(14, 2), sum(round(total * 0.25, 2))::DECIMAL(14, 2),
           sum(round(total * 0.75 - paid, 2))::DECIMAL(14, 2)
    FROM daily
    GROUP BY ALL
)
SELECT 'expected' AS side, * FROM (FROM monthly_settlement EXCEPT ALL FROM actual)
UNION ALL
SELECT 'actual', * FROM (FROM actual EXCEPT ALL FROM monthly_settlement)
