WITH audit AS (
  SELECT DISTINCT 'route_audit' AS history, id, rev, revtype, version FROM route_audit
  UNION ALL SELECT DISTINCT 'snapshot_history', id, rev, revtype, version FROM snapshot_history),
lives AS (
  SELECT *, (SELECT count(*) FROM audit d WHERE d.history = a.history AND d.id = a.id AND d.rev < a.rev AND d.revtype = 2) AS life
  FROM audit a WHERE revtype IS DISTINCT FROM 2),
pairs AS (
  SELECT *, lag(version) OVER w AS last_version, lag(rev) OVER w AS last_rev
  FROM lives WHERE version IS NOT NULL WINDOW w AS (PARTITION BY history, id, life ORDER BY version, rev)),
counted AS (
  SELECT p.*, (SELECT count(*) FROM lives u WHERE u.history = p.history AND u.id = p.id AND u.life = p.life AND u.version IS NULL
               AND u.rev < greatest(p.rev, coalesce(p.last_rev, p.rev)) AND u.rev > least(coalesce(p.last_rev, -1), p.rev)) AS unknown
  FROM pairs p)
SELECT history, id, sum(greatest(version - coalesce(last_version, -1) - 1 - unknown, 0))::BIGINT AS missing_versions,
       count(*) FILTER (rev < last_rev) AS backward_steps
FROM counted GROUP BY history, id
HAVING missing_versions > 0 OR backward_steps > 0
