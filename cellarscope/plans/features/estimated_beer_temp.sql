-- The pill's temperature while it is fresh, else the chamber's plus a well-founded fallback gap.
SELECT batch_id, cutoff, pill_stale_hours,
       CASE WHEN pill_at IS NULL THEN 'no_pill'
            WHEN pill_stale_hours <= 2 THEN 'measured'
            WHEN fallback_gap_points >= 3 AND fallback_gap_c IS NOT NULL
                 AND controller_temp_c IS NOT NULL THEN 'estimated'
            ELSE 'not_estimable' END AS source,
       CASE source WHEN 'measured' THEN pill_temp_c
                   WHEN 'estimated' THEN controller_temp_c + fallback_gap_c END AS beer_temp_c,
       gravity_sg
FROM {{daily_device_state}}
JOIN {{fallback_gap}} USING (batch_id, cutoff)
