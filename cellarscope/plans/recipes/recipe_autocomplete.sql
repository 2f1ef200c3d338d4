-- The first 25 recipes whose names contain each request's focused text.
WITH requests AS (
  SELECT DISTINCT message_id,
         lower(coalesce(list_filter(options, lambda o: o.focused)[1].value, '')) AS typed
  FROM chat_inbox
  WHERE kind = 'autocomplete'
)
SELECT message_id,
       row_number() OVER (PARTITION BY message_id ORDER BY lower(name), recipe_id)::INT AS position,
       recipe_id, name
FROM requests
JOIN recipes ON contains(lower(name), typed)
QUALIFY "position" <= 25
