SELECT a.id, a.airline, a.source_airport, a.destination_airport, a.code_share, a.stops, a.equipment, a.departure_time,
       a.created_at, a.updated_at, a.created_by, a.updated_by,
       coalesce(a.version, (SELECT count(*) FROM route_audit b WHERE b.id = a.id AND b.rev < a.rev AND b.rev >
           coalesce((SELECT max(d.rev) FROM route_audit d WHERE d.id = a.id AND d.rev < a.rev AND d.revtype = 2), -1))),
       a.rev, a.next_rev, make_timestamp(f.revtstmp * 1000), make_timestamp(t.revtstmp * 1000)
FROM (SELECT *, lead(rev) OVER (PARTITION BY id ORDER BY rev) AS next_rev FROM route_audit) a
LEFT JOIN revision_info f ON f.rev = a.rev
LEFT JOIN revision_info t ON t.rev = a.next_rev
WHERE a.revtype IS DISTINCT FROM 2
