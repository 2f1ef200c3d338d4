-- What became of the items of each telemetry fetch.
WITH fetches AS (
  SELECT endpoint, fetched_at, count(*) AS responses,
         count(*) FILTER (coalesce(json_type(try_cast(body AS JSON)), '') NOT IN ('OBJECT', 'ARRAY'))
           AS bad_bodies
  FROM api_responses
  WHERE endpoint IN ('pill_telemetry', 'controller_telemetry')
  GROUP BY ALL
), fates AS (
  SELECT endpoint, fetched_at,
         CASE WHEN NOT usable THEN 'rejected'
              WHEN EXISTS (FROM {{device_readings}} s
                           WHERE s.sensor = i.sensor AND s.device_id = i.device_id
                             AND s.time_utc = i.time_utc) THEN 'stored'
              WHEN arrival > 1 THEN 'repeated'
              ELSE 'fresh' END AS fate
  FROM {{telemetry_items}} i
)
SELECT endpoint, fetched_at, responses, bad_bodies, count(fate) AS items,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'fresh') AS fresh
FROM fetches
LEFT JOIN fates USING (endpoint, fetched_at)
GROUP BY ALL
