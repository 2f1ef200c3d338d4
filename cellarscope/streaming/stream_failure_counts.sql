-- The failures of each local day, workflow and step.
SELECT timezone('Etc/GMT-7', failed_at)::DATE AS local_day, workflow_name, node_name,
       count(*) AS failures, min(failed_at) AS first_at, max(failed_at) AS last_at
FROM {{workflow_failures}}
GROUP BY ALL
