SELECT entry_id, component_name, status FROM component_log
WHERE status IS NULL OR status NOT IN ('ready', 'running', 'failed', 'disabled')
