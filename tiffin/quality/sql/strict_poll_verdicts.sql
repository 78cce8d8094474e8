-- uses: sound_deliveries
WITH polls AS (
    SELECT fetched_at, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
           min(seq) FILTER (bad) AS first_bad_seq, NOT bool_or(bad) AS "committed"
    FROM (
        SELECT DISTINCT fetched_at, seq, seq NOT IN (SELECT seq FROM sound_deliveries) AS bad
        FROM delivery_feed
    )
    GROUP BY ALL
), kept AS (
    SELECT delivery_id, arg_max(fetched_at, seq) AS fetched_at
    FROM sound_deliveries JOIN polls USING (fetched_at)
    WHERE "committed"
    GROUP BY ALL
)
SELECT polls.*, count(delivery_id) AS rows_in_table
FROM polls LEFT JOIN kept USING (fetched_at)
GROUP BY ALL
