-- The messages that are typed commands, with the last value of each argument.
WITH matched AS (
  SELECT DISTINCT message_id, received_at,
         regexp_extract(regexp_replace(content, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
                        '(?i)^!ferment[[:space:]]+(start|stop)[[:space:]]+([^\n\r\x{2028}\x{2029}]*)$',
                        ['action', 'rest']) AS parts
  FROM chat_inbox
  WHERE kind = 'message'
), commands AS (
  SELECT *, list_transform(['pill=', 'controller=', 'beer=', 'date='], lambda key: regexp_replace(
              list_filter(regexp_extract_all(parts.rest, '\w+=(?:"[^"]*"|[^[:space:]]+)'),
                          lambda argument: starts_with(argument, key))[-1],
              '^\w+=(?:"([^"]*)"$|(.*))', '\1\2')) AS chosen
  FROM matched
  WHERE parts.action <> ''
)
SELECT message_id, lower(parts.action) AS action, chosen[1] AS pill, chosen[2] AS controller,
       chosen[3] AS beer,
       coalesce(if(regexp_full_match(chosen[4], '\d\d?/\d\d?/\d{4}[[:space:]]+\d\d?:\d\d'),
                   timezone('Etc/GMT-7', try_strptime(chosen[4], '%d/%m/%Y %H:%M')), NULL),
                received_at) AS start_date,
       make_timestamptz((message_id::HUGEINT // 4194304 + 1420070400000)::BIGINT * 1000) AS sent_at
FROM commands
