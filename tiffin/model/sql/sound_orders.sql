SELECT *,
       restaurant.id AS restaurant_id,
       order_user.id AS user_id,
       list_sum([item.price * item.quantity::DECIMAL(20, 0) FOR item IN order_items]) AS item_total
FROM order_feed
WHERE update_ts IS NOT NULL AND final_status IS NOT NULL
  AND restaurant.id IS NOT NULL AND order_user.id IS NOT NULL
  AND year(order_date) BETWEEN 2022 AND 2499
  AND coalesce(list_bool_and([
        (item.id IS NOT NULL AND item.price >= 0 AND item.quantity >= 0) IS TRUE
        FOR item IN order_items]), true)
