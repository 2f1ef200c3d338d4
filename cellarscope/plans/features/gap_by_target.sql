-- The gap to the nearest controller reading, per batch and target level.
SELECT batch_id, round(n.target_c::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS target_c,
       count(*) AS points, avg(gap_c) AS mean_gap_c, stddev_samp(gap_c) AS sd_gap_c
FROM {{nearest_controller_reading}} n
WHERE gap_c IS NOT NULL AND n.target_c IS NOT NULL
GROUP BY ALL
