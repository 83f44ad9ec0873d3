WITH audit AS (
  SELECT *, coalesce(id, '') || '|' || coalesce(CAST(rev AS VARCHAR), '') AS row_key FROM route_audit)
SELECT DISTINCT table_name, row_key, rule FROM (
  SELECT 'route_current' AS table_name, id AS row_key, 'id_length' AS rule FROM route_current WHERE length(id) <> 32
  UNION ALL
  SELECT 'route_current', id, 'too_long' FROM route_current
  WHERE length(airline) > 255 OR length(source_airport) > 255 OR length(destination_airport) > 255
     OR length(code_share) > 255 OR length(equipment) > 255 OR length(created_by) > 64 OR length(updated_by) > 64
  UNION ALL
  SELECT 'route_current', id, 'required_null' FROM route_current
  WHERE id IS NULL OR stops IS NULL OR created_at IS NULL OR updated_at IS NULL OR version IS NULL
  UNION ALL
  SELECT 'route_audit', row_key, 'id_length' FROM audit WHERE length(id) <> 32
  UNION ALL
  SELECT 'route_audit', row_key, 'too_long' FROM audit
  WHERE length(airline) > 255 OR length(source_airport) > 255 OR length(destination_airport) > 255
     OR length(code_share) > 255 OR length(equipment) > 255 OR length(created_by) > 64 OR length(updated_by) > 64
  UNION ALL
  SELECT 'route_audit', row_key, 'required_null' FROM audit WHERE id IS NULL OR rev IS NULL
  UNION ALL
  SELECT 'revision_info', CAST(rev AS VARCHAR), 'too_long' FROM revision_info WHERE length(username) > 64
  UNION ALL
  SELECT 'revision_info', CAST(rev AS VARCHAR), 'required_null' FROM revision_info WHERE rev IS NULL
  UNION ALL
  SELECT 'route_current', id, 'duplicate_key' FROM route_current WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'route_audit', id || '|' || CAST(rev AS VARCHAR), 'duplicate_key' FROM route_audit
  WHERE id IS NOT NULL AND rev IS NOT NULL GROUP BY id, rev HAVING count(*) > 1
  UNION ALL
  SELECT 'revision_info', CAST(rev AS VARCHAR), 'duplicate_key' FROM revision_info
  WHERE rev IS NOT NULL GROUP BY rev HAVING count(*) > 1
  UNION ALL
  SELECT 'route_audit', a.row_key, 'missing_revision' FROM audit a
  WHERE a.rev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM revision_info r WHERE r.rev = a.rev)
)
