SELECT * FROM (
    SELECT 'user_feed' AS source_table, seq, unnest([
        CASE WHEN name IS NULL THEN 'no_name' END,
        CASE WHEN login IS NULL THEN 'no_login' END,
        CASE WHEN update_ts IS NULL THEN 'no_update_ts' END]) AS reason, user_id AS object_id
    FROM user_feed
    UNION
    SELECT 'restaurant_feed', seq, unnest([
        CASE WHEN name IS NULL THEN 'no_name' END,
        CASE WHEN update_ts IS NULL THEN 'no_update_ts' END,
        CASE WHEN update_ts >= TIMESTAMP '2099-12-31' THEN 'time_range' END,
        CASE WHEN list_bool_or([entry._id IS NULL OR entry.name IS NULL OR entry.price IS NULL
                                FOR entry IN menu]) THEN 'entry_incomplete' END,
        CASE WHEN list_bool_or([entry.price < 0 FOR entry IN menu]) THEN 'negative_price' END]),
        restaurant_id
    FROM restaurant_feed
)
WHERE reason IS NOT NULL
