-- A pill is busy through the first start since its last stop, or through a stored batch before any stop.
WITH commands AS (
  SELECT *, message_id::HUGEINT AS id, command = 'ferment_start' AS is_start,
         pill IS NULL OR (is_start AND (beer IS NULL OR date IS NULL)) AS invalid,
         if(invalid, NULL, pill_device_id) AS pill_id
  FROM {{slash_requests}}
  WHERE command IN ('ferment_start', 'ferment_stop')
), after_stop AS (
  SELECT *, (SELECT max(e.id) FROM commands e
             WHERE e.pill_id = c.pill_id AND NOT e.is_start AND e.id < c.id) AS last_stop
  FROM commands c
), holders AS (
  SELECT *, (SELECT min(b.batch_id) FROM batches b
             WHERE b.pill_device_id = c.pill_id AND b.status = 'active' AND last_stop IS NULL) AS stored,
            (SELECT arg_min(e.message_id, e.id) FROM commands e
             WHERE e.pill_id = c.pill_id AND e.is_start
               AND e.id < c.id AND e.id > coalesce(last_stop, -1)) AS opener
  FROM after_stop c
)
SELECT message_id,
       CASE WHEN invalid THEN 'invalid'
            WHEN pill_id IS NULL THEN 'unknown_pill'
            WHEN stored IS NULL AND opener IS NULL THEN if(is_start, 'started', 'not_active')
            ELSE if(is_start, 'already_active', 'stopped') END AS outcome,
       pill_id AS pill_device_id, stored AS stored_batch_id, if(stored IS NULL, opener, NULL) AS started_by
FROM holders
