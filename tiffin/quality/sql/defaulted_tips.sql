-- uses: typed_deliveries
SELECT DISTINCT seq, delivery_id,
       CASE WHEN tip_sum >= 0 THEN tip_sum WHEN omitted THEN 0 END::DECIMAL(14, 2) AS tip_sum,
       CASE WHEN tip_sum >= 0 THEN 'given' WHEN omitted THEN 'defaulted' ELSE 'violation' END
           AS outcome
FROM (SELECT *, NOT list_contains(json_keys(body), 'tip_sum') AS omitted FROM typed_deliveries)
WHERE delivery_id IS NOT NULL
