SELECT * FROM restaurant_feed
WHERE name IS NOT NULL AND update_ts < TIMESTAMP '2099-12-31'
  AND coalesce(list_bool_and([
        (entry._id IS NOT NULL AND entry.name IS NOT NULL AND entry.price >= 0) IS TRUE
        FOR entry IN menu]), true)
