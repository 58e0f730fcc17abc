SELECT l.component_name, l.status, l.notes, l.updated_at, s.last_success_at
FROM (SELECT *, row_number() OVER (PARTITION BY component_name ORDER BY updated_at DESC, entry_id DESC) AS rn
      FROM component_log) l
JOIN (SELECT component_name, max(last_success_at) AS last_success_at FROM component_log GROUP BY 1) s
  USING (component_name)
WHERE l.rn = 1
