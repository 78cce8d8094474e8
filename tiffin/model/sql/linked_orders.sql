-- uses: current_orders, sound_users, sound_restaurants
SELECT * FROM current_orders
WHERE final_status IN ('CLOSED', 'CANCELLED')
  AND user_id IN (SELECT user_id FROM sound_users)
  AND restaurant_id IN (SELECT restaurant_id FROM sound_restaurants)
