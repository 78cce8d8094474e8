-- uses: typed_deliveries
SELECT * FROM typed_deliveries
WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL
  AND address IS NOT NULL AND order_ts IS NOT NULL AND stated_sum IS NOT NULL
  AND rate BETWEEN 1 AND 5 AND tip_sum >= 0 AND year(delivery_ts) BETWEEN 2022 AND 2499
