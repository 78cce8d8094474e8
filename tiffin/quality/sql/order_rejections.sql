SELECT DISTINCT * FROM (
    SELECT seq, unnest([
        CASE WHEN update_ts IS NULL THEN 'no_update_ts' END,
        CASE WHEN final_status IS NULL THEN 'no_status' END,
        CASE WHEN order_date IS NULL THEN 'no_date' END,
        CASE WHEN year(order_date) NOT BETWEEN 2022 AND 2499 THEN 'date_range' END,
        CASE WHEN restaurant.id IS NULL THEN 'no_restaurant' END,
        CASE WHEN order_user.id IS NULL THEN 'no_user' END,
        CASE WHEN list_bool_or([item.id IS NULL OR item.price IS NULL OR item.quantity IS NULL
                                FOR item IN order_items]) THEN 'item_incomplete' END,
        CASE WHEN list_bool_or([item.price < 0 OR item.quantity < 0 FOR item IN order_items])
             THEN 'item_negative' END]) AS reason, order_id
    FROM order_feed
)
WHERE reason IS NOT NULL
