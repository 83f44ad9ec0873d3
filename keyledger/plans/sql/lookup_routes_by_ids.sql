SELECT c.*, q.requests
FROM route_current c
JOIN (SELECT route_id, count(*) AS requests FROM route_removals WHERE route_id IS NOT NULL GROUP BY route_id) q
  ON c.id = q.route_id
