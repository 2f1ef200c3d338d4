-- All recipes whose names contain each searched text.
WITH searches AS (
  SELECT lower(coalesce(search, '')) AS search_text, count(*) AS requests
  FROM {{slash_requests}}
  WHERE command = 'ferment_recipes'
  GROUP BY ALL
)
SELECT search_text, recipe_id, row_number() OVER (same ORDER BY lower(name), recipe_id) AS position,
       name, style_name, requests,
       strftime(timezone('Etc/GMT-7', max(last_synced_at) OVER same), '%d/%m/%Y') AS last_synced
FROM searches
JOIN recipes ON contains(lower(name), search_text)
WINDOW same AS (PARTITION BY search_text)
