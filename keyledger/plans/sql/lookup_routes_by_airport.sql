WITH busiest AS (
  SELECT source_airport AS code FROM route_current WHERE source_airport IS NOT NULL
  GROUP BY source_airport ORDER BY count(*) DESC, source_airport LIMIT 1)
SELECT c.*,
       CASE WHEN c.source_airport = b.code AND c.destination_airport = b.code THEN 'both'
            WHEN c.source_airport = b.code THEN 'source'
            ELSE 'destination' END AS role
FROM route_current c, busiest b
WHERE c.source_airport = b.code OR c.destination_airport = b.code
