-- The first thing that is wrong with each slash command.
WITH checked AS (
  SELECT *, CASE WHEN command IN ('ferment_start', 'ferment_stop', 'ferment_status', 'ferment_set_temp')
                      AND pill IS NULL THEN 'pill'
                 WHEN command = 'ferment_start' AND beer IS NULL THEN 'beer'
                 WHEN command = 'ferment_start' AND date IS NULL THEN 'date'
                 WHEN command = 'ferment_set_temp' AND target IS NULL THEN 'target' END AS missing
  FROM {{slash_requests}}
)
SELECT message_id, command,
       CASE WHEN coalesce(command, '') NOT IN ('ferment_start', 'ferment_stop', 'ferment_status',
                                               'ferment_set_temp', 'ferment_recipes') THEN 'unknown_command'
            WHEN missing IS NOT NULL THEN 'missing_option'
            WHEN command = 'ferment_set_temp' AND NOT regexp_full_match(target, '-?\d+(\.\d+)?')
              THEN 'bad_number'
            ELSE 'ok' END AS verdict,
       if(verdict = 'bad_number', 'target', missing) AS option_name
FROM checked
