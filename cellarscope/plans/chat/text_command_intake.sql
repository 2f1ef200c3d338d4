-- Every batch after the typed commands beyond the first cursor.
WITH commands AS (
  SELECT message_id::BIGINT AS id, action, start_date, nullif(beer, '') AS beer_name,
         (SELECT min(device_id) FROM devices
          WHERE device_type = 'pill' AND trim(device_name, ' ') = trim(pill, ' ')) AS pill_id,
         (SELECT min(device_id) FROM devices
          WHERE device_type = 'temp_controller'
            AND trim(device_name, ' ') = trim(controller, ' ')) AS controller_id
  FROM {{parse_text_commands}}
  WHERE id > 1356855666278400000
)
SELECT 'stored' AS origin, batch_id AS origin_id, pill_device_id, temp_controller_device_id,
       start_date, beer_name,
       if(status = 'active' AND EXISTS (FROM commands WHERE action = 'stop' AND pill_id = pill_device_id),
          'done', status) AS status
FROM batches
UNION ALL
SELECT 'message', id, pill_id, controller_id, start_date, beer_name,
       if(EXISTS (FROM commands later
                  WHERE later.action = 'stop' AND later.pill_id = c.pill_id AND later.id > c.id),
          'done', 'active')
FROM commands c
WHERE action = 'start'
