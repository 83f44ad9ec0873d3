SELECT r.username, count(*) AS revisions, coalesce(sum(c.n), 0) AS changes,
       min(r.revtstmp) AS first_change, max(r.revtstmp) AS last_change
FROM revision_info r
LEFT JOIN (SELECT rev, count(*) AS n FROM route_audit GROUP BY rev) c ON r.rev = c.rev
GROUP BY r.username
