SELECT a.rev, a.id, a.revtype,
       CASE WHEN a.revtype = 2 THEN p_airline ELSE airline END, CASE WHEN a.revtype = 2 THEN p_source ELSE source_airport END,
       CASE WHEN a.revtype = 2 THEN p_destination ELSE destination_airport END,
       CASE WHEN a.revtype = 2 THEN p_time ELSE departure_time END,
       p_code, code_share, p_stops, stops, p_equipment, equipment,
       list_filter(['code_share', 'stops', 'equipment'], lambda f:
           (f = 'code_share' AND p_code IS DISTINCT FROM code_share) OR (f = 'stops' AND p_stops IS DISTINCT FROM stops)
           OR (f = 'equipment' AND p_equipment IS DISTINCT FROM equipment)),
       make_timestamp(r.revtstmp * 1000), r.username
FROM (SELECT *, lag(airline) OVER w AS p_airline, lag(source_airport) OVER w AS p_source,
             lag(destination_airport) OVER w AS p_destination, lag(departure_time) OVER w AS p_time,
             lag(code_share) OVER w AS p_code, lag(stops) OVER w AS p_stops, lag(equipment) OVER w AS p_equipment
      FROM route_audit WINDOW w AS (PARTITION BY id ORDER BY rev)) a
LEFT JOIN revision_info r ON r.rev = a.rev
