SELECT CAST(row_number() OVER (ORDER BY updates DESC, id) AS INTEGER) AS rank, id, updates
FROM (SELECT id, count(*) AS updates FROM route_audit WHERE revtype = 1 GROUP BY id)
ORDER BY updates DESC, id
LIMIT 20
