SELECT c.* FROM route_current c
WHERE NOT EXISTS (SELECT 1 FROM route_removals q WHERE q.route_id = c.id)
