-- The simultaneous pairs of each batch and hour.
SELECT batch_id, make_timestamptz(epoch_us(pill_time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS pairs, avg(gap_c) AS mean_gap_c
FROM {{simultaneous_pairs}}
GROUP BY ALL
