-- Each slash command once, with its options, its pill and that pill's newest active batch.
WITH given AS (
  SELECT DISTINCT message_id, command, received_at, author,
         list_transform(['pill', 'beer', 'date', 'recipe', 'target', 'remark', 'search'], lambda wanted:
           nullif(list_filter(options, lambda o: o.name = wanted)[-1].value, '')) AS chosen
  FROM chat_inbox
  WHERE kind = 'command'
), resolved AS (
  SELECT * EXCLUDE (chosen), chosen[1] AS pill, chosen[2] AS beer, chosen[3] AS date,
         chosen[4] AS recipe, chosen[5] AS target, chosen[6] AS remark, chosen[7] AS search,
         (SELECT min(device_id) FROM devices
          WHERE device_type = 'pill' AND trim(device_name, ' ') = trim(chosen[1], ' ')) AS pill_device_id
  FROM given
), newest AS (
  SELECT pill_device_id, max(batch_id) AS batch_id,
         arg_max_null(temp_controller_device_id, batch_id) AS controller_id
  FROM batches
  WHERE status = 'active'
  GROUP BY ALL
)
SELECT * FROM resolved LEFT JOIN newest USING (pill_device_id)
