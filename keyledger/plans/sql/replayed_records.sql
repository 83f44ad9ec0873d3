SELECT seq, count(*) AS copies FROM route_feed GROUP BY seq HAVING count(*) > 1
