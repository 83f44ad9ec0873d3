SELECT CAST(make_timestamp(r.revtstmp * 1000) AS DATE) AS change_date, a.revtype,
       count(*) AS changes, count(DISTINCT a.id) AS routes, count(DISTINCT a.rev) AS revisions
FROM route_audit a JOIN revision_info r ON a.rev = r.rev
GROUP BY 1, 2
