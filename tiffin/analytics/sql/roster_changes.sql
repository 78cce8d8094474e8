-- uses: sound_couriers
WITH pulls AS (
    SELECT dense_rank() OVER (ORDER BY fetched_at) AS pull_no, fetched_at, courier_id,
           arg_max(courier_name, seq) AS courier_name
    FROM sound_couriers
    GROUP BY fetched_at, courier_id
)
SELECT fetched_at AS pulled_at, courier_id,
       CASE WHEN old_name IS NULL THEN 'joined' WHEN new_name IS NULL THEN 'left'
            ELSE 'renamed' END AS change,
       old_name, new_name
FROM (SELECT pull_no + 1 AS pull_no, courier_id, courier_name AS old_name FROM pulls)
FULL JOIN (SELECT pull_no, courier_id, courier_name AS new_name FROM pulls)
    USING (pull_no, courier_id)
JOIN (SELECT DISTINCT pull_no, fetched_at FROM pulls) USING (pull_no)
WHERE old_name IS DISTINCT FROM new_name
