-- uses: current_orders, sound_ranks
SELECT order_key, user_id, paid_before, id AS rank_id, name AS rank_name, bonus_percent
FROM (
    SELECT order_id AS order_key, user_id, coalesce(sum(payment) OVER (
        PARTITION BY user_id ORDER BY order_date, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(14, 2) AS paid_before
    FROM current_orders
    WHERE final_status = 'CLOSED'
)
LEFT JOIN sound_ranks ON min_payment_threshold <= paid_before
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY min_payment_threshold DESC, id) = 1
