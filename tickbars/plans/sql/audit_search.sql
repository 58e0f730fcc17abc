SELECT audit_id, run_id, audit_name, severity, issue_count, created_at
FROM audit_log WHERE lower(trim(severity)) = 'error'
