-- uses: bonus_lines
SELECT event_id, line_no, order_id, product_id, quantity, product_cost, bonus_payment, bonus_grant
FROM bonus_lines
