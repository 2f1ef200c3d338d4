-- The sections of each scheduled verdict, cut into pieces of 1900 code points.
WITH written AS (
  SELECT reply_id, [
    'phase: ' || phase,
    array_to_string(list_transform(json_extract(verdict, '$.phase_timeline[*]'), lambda entry:
      format('• {}: {} - {} | {}', coalesce(entry ->> '$.phase', '-'), coalesce(entry ->> '$.from', '-'),
             coalesce(entry ->> '$.to', '-'), coalesce(entry ->> '$.summary', '-'))), chr(10)),
    reasoning,
    if(says_approaching,
       array_to_string(['• ' || (action ->> '$') FOR action IN json_extract(verdict, '$.prep_actions[*]')
                        IF json_type(action) = 'VARCHAR'], chr(10)), NULL),
    'aim for ' || goal_c::VARCHAR::DECIMAL(38, 2) || ' C'] AS texts
  FROM {{reply_verdicts}}
  WHERE caller = 'cron' AND verdict IS NOT NULL
), cut AS (
  SELECT reply_id, place, begins, substr(texts[place], begins, 1900) AS content
  FROM written, range(1, 6) AS places(place),
       unnest(generate_series(1, length(texts[place]), 1900)) AS offsets(begins)
)
SELECT reply_id, row_number() OVER (PARTITION BY reply_id ORDER BY place, begins)::INT AS seq,
       ['status', 'timeline', 'reasoning', 'prep', 'advice'][place] AS section, content,
       seq = count(*) OVER (PARTITION BY reply_id) AS is_last
FROM cut
