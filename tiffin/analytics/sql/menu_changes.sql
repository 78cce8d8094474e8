-- uses: menu_entries, restaurant_history
WITH entries AS (
    SELECT * FROM menu_entries JOIN restaurant_history USING (restaurant_id, active_from)
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY restaurant_id, active_from, product_id)
)
SELECT restaurant_id, changed_at, product_id,
       CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
            WHEN old_price <> new_price THEN 'repriced' ELSE 'renamed' END AS change,
       old_price, new_price
FROM (
    SELECT restaurant_id, active_to AS changed_at, product_id, product_name AS old_name,
           product_price AS old_price
    FROM entries
    WHERE active_to < TIMESTAMP '2099-12-31'
)
FULL JOIN (
    SELECT restaurant_id, active_from AS changed_at, product_id, product_name AS new_name,
           product_price AS new_price
    FROM entries
) USING (restaurant_id, changed_at, product_id)
WHERE old_price IS DISTINCT FROM new_price OR old_name <> new_name
