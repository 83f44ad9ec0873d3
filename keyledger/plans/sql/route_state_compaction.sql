WITH snapshots AS (SELECT DISTINCT * FROM route_snapshots),
states AS (
  SELECT batch_id, id, 1 AS stored, 0 AS rev, 0 AS revtype, * EXCLUDE (batch_id, id) FROM snapshots
  UNION ALL SELECT DISTINCT batch_id, id, 0, rev, revtype, * EXCLUDE (batch_id, id, rev, revtype) FROM snapshot_history),
last AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, stored DESC, rev DESC) = 1)
SELECT id, * EXCLUDE (batch_id, id, stored, rev, revtype), batch_id,
       (SELECT count(*) FROM snapshots s WHERE s.id = last.id AND s.batch_id < last.batch_id)
FROM last WHERE revtype IS DISTINCT FROM 2
