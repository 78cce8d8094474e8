-- uses: sound_couriers
SELECT courier_id, arg_min(courier_name, seq) AS courier_name FROM sound_couriers GROUP BY ALL
