WITH first_match AS (
  SELECT c.id, min(q.request_id) AS request_id
  FROM route_removals q JOIN route_current c ON q.route_id = c.id
  GROUP BY c.id),
numbered AS (
  SELECT f.id, f.request_id,
         (SELECT coalesce(max(rev), 0) FROM revision_info) + row_number() OVER (ORDER BY f.request_id) AS rev
  FROM first_match f)
SELECT n.id, n.rev, CAST(2 AS SMALLINT) AS revtype,
       CAST(NULL AS VARCHAR) AS airline, CAST(NULL AS VARCHAR) AS source_airport,
       CAST(NULL AS VARCHAR) AS destination_airport, CAST(NULL AS VARCHAR) AS code_share,
       CAST(NULL AS INTEGER) AS stops, CAST(NULL AS VARCHAR) AS equipment,
       CAST(NULL AS TIMESTAMP) AS departure_time, CAST(NULL AS TIMESTAMP) AS created_at,
       CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS VARCHAR) AS created_by,
       CAST(NULL AS VARCHAR) AS updated_by, CAST(NULL AS BIGINT) AS version,
       epoch_us(q.requested_at) // 1000 AS revtstmp, 'system' AS username
FROM numbered n JOIN route_removals q ON n.request_id = q.request_id
