-- What each start command's names and date stand for.
WITH named_recipes AS (
  SELECT lower(trim(name, ' ')) AS folded, min(recipe_id) AS recipe_id FROM recipes GROUP BY ALL
)
SELECT message_id, pill_device_id, pairs.paired_device_id AS controller_device_id, recipe_id,
       CASE WHEN recipe IS NULL THEN 'not_given' WHEN recipe_id IS NULL THEN 'not_found'
            ELSE 'matched' END AS recipe_match,
       coalesce(if(regexp_full_match(date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d'),
                   timezone('Etc/GMT-7', try_strptime(date, '%d/%m/%Y %H:%M')), NULL),
                received_at) AS start_date,
       battery_percent, coalesce(battery_percent < 30, false) AS low_battery
FROM {{slash_requests}} c
LEFT JOIN {{device_pairing}} pairs ON pairs.device_id = c.pill_device_id AND pairing = 'paired'
LEFT JOIN named_recipes ON folded = lower(trim(recipe, ' '))
ASOF LEFT JOIN (FROM pill_readings WHERE battery_percent IS NOT NULL) p
  ON p.device_id = c.pill_device_id AND c.received_at >= p.time_utc
WHERE command = 'ferment_start'
