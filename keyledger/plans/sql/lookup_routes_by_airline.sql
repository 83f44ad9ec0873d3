WITH busiest AS (
  SELECT airline FROM route_current WHERE airline IS NOT NULL
  GROUP BY airline ORDER BY count(*) DESC, airline LIMIT 1)
SELECT c.* FROM route_current c WHERE c.airline = (SELECT airline FROM busiest)
