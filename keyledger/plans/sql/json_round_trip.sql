SELECT id, airline, source_airport, destination_airport, code_share, coalesce(stops, 0) AS stops, equipment,
       date_trunc('minute', departure_time) AS departure_time
FROM route_current
