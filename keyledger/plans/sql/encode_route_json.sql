SELECT id,
       '{' || concat_ws(',',
         CASE WHEN airline IS NOT NULL THEN '"airline":' || to_json(airline) END,
         CASE WHEN source_airport IS NOT NULL THEN '"sourceAirport":' || to_json(source_airport) END,
         CASE WHEN destination_airport IS NOT NULL THEN '"destinationAirport":' || to_json(destination_airport) END,
         CASE WHEN code_share IS NOT NULL THEN '"codeShare":' || to_json(code_share) END,
         '"stops":' || CAST(coalesce(stops, 0) AS VARCHAR),
         CASE WHEN equipment IS NOT NULL THEN '"equipment":' || to_json(equipment) END,
         CASE WHEN departure_time IS NOT NULL
              THEN '"departureTime":"' || strftime(departure_time, '%Y-%m-%d %H:%M') || '"' END
       ) || '}' AS value
FROM route_current
