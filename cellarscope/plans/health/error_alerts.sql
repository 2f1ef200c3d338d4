-- The alert text of each failure, within the chat's limit.
SELECT event_id, workflow_name, node_name, message, execution_id, mode,
       if(length(text) > 1900, left(text, 1900) || '…', text) AS content
FROM (SELECT *, concat_ws(chr(10), 'Failed: workflow "' || workflow_name || '"', 'node: ' || node_name,
                          'error: ' || message, 'execution: ' || execution_id || ' (' || mode || ')',
                          url) AS text
      FROM {{workflow_failures}})
