-- The JSON objects that are a response's body or elements of it.
WITH listed AS (
  SELECT * EXCLUDE (body),
         CASE json_type(try_cast(body AS JSON))
           WHEN 'ARRAY' THEN json_extract(try_cast(body AS JSON), '$[*]')
           WHEN 'OBJECT' THEN [try_cast(body AS JSON)]
         END AS elements
  FROM api_responses
)
SELECT *
FROM (SELECT * EXCLUDE (elements), unnest(elements) AS item,
             generate_subscripts(elements, 1) AS place
      FROM listed)
WHERE json_type(item) = 'OBJECT'
