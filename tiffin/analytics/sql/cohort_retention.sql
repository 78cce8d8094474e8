-- uses: current_orders
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_since,
       cohort_users, count(DISTINCT user_id) AS active_users, count(*) AS orders_count,
       coalesce(sum(item_total), 0)::DECIMAL(14, 2) AS revenue
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE
                   AS cohort_month
        FROM current_orders
        WHERE final_status = 'CLOSED'
    )
)
GROUP BY ALL
