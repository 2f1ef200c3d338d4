-- The first rule that applies to each batch's pill curve on each replayed day.
WITH points AS (
  SELECT *, epoch_us(cutoff) - epoch_us(time_utc) AS age, age <= 24 * 3600000000 AS closing
  FROM {{replay_cutoffs}}
  LEFT JOIN pill_readings
    ON device_id = pill_device_id AND gravity_sg IS NOT NULL AND temperature_c IS NOT NULL
   AND time_utc BETWEEN start_date AND cutoff
), days AS (
  SELECT batch_id, cutoff, arg_min(gravity_sg, time_utc) AS og, arg_max(temperature_c, time_utc) AS beer,
         if(og > 1, 100 * (og - arg_max(gravity_sg, time_utc)) / (og - 1), NULL) AS attenuation_percent,
         if(max(age) FILTER (closing) - min(age) >= 12 * 3600000000,
            arg_min(gravity_sg, time_utc) FILTER (closing) - arg_max(gravity_sg, time_utc), NULL) AS fall,
         abs(fall) < 0.001 AND attenuation_percent >= 5 AND min(age) <= 2 * 3600000000 AS flat
  FROM points
  GROUP BY batch_id, cutoff
)
SELECT batch_id, cutoff, attenuation_percent,
       CASE WHEN attenuation_percent IS NULL THEN 'unknown'
            WHEN beer_when_flat IS NOT NULL AND beer <= 4 THEN 'cold_crash'
            WHEN beer - beer_when_flat >= 2 THEN 'diacetyl_rest'
            WHEN flat THEN 'fg_stable'
            WHEN attenuation_percent < 5 THEN 'lag'
            WHEN fall >= 0.016 THEN 'high_krausen'
            WHEN attenuation_percent >= 60 THEN 'slowing_ferment'
            ELSE 'active_ferment' END AS phase,
       phase = 'fg_stable' AND attenuation_percent < 60 AS stuck
FROM days d,
     LATERAL (SELECT arg_min(e.beer, e.cutoff) AS beer_when_flat FROM days e
              WHERE e.batch_id = d.batch_id AND e.cutoff < d.cutoff AND e.flat)
