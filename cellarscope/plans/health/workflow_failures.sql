-- Each failure event once, with placeholders for what it leaves null or empty.
SELECT DISTINCT event_id, failed_at,
       coalesce(nullif(workflow.name, ''), 'unknown workflow') AS workflow_name,
       coalesce(nullif(execution.error.node.name, ''), nullif(execution.last_node_executed, ''), '-')
         AS node_name,
       coalesce(nullif(execution.error.message, ''), 'no details') AS message,
       coalesce(nullif(execution.id, ''), '-') AS execution_id,
       coalesce(nullif(execution.mode, ''), '-') AS mode,
       nullif(execution.url, '') AS url
FROM error_events
