-- uses: sound_couriers
SELECT courier_id AS object_id, arg_max(payload, seq) AS object_value, max(seq) AS source_seq
FROM sound_couriers
GROUP BY ALL
