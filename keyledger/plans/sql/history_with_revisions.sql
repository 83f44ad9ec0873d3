SELECT a.id, a.rev, a.revtype, a.airline, a.source_airport, a.destination_airport, a.code_share, a.stops,
       a.equipment, a.departure_time, a.created_at, a.updated_at, a.created_by, a.updated_by, a.version,
       r.revtstmp, r.username, make_timestamp(r.revtstmp * 1000) AS changed_at
FROM route_audit a LEFT JOIN revision_info r ON a.rev = r.rev
