WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rev DESC) AS rn FROM route_audit)
  WHERE rn = 1),
j AS (
  SELECT coalesce(c.id, l.id) AS id,
    CASE
      WHEN c.id IS NOT NULL AND l.id IS NULL THEN 'missing_in_history'
      WHEN c.id IS NOT NULL AND l.revtype = 2 THEN 'deleted_but_present'
      WHEN c.id IS NULL AND l.id IS NOT NULL AND l.revtype <> 2 THEN 'missing_in_table'
      WHEN c.id IS NOT NULL AND l.id IS NOT NULL AND (
           c.airline IS DISTINCT FROM l.airline OR c.source_airport IS DISTINCT FROM l.source_airport
        OR c.destination_airport IS DISTINCT FROM l.destination_airport OR c.code_share IS DISTINCT FROM l.code_share
        OR c.stops IS DISTINCT FROM l.stops OR c.equipment IS DISTINCT FROM l.equipment
        OR c.departure_time IS DISTINCT FROM l.departure_time OR c.created_at IS DISTINCT FROM l.created_at
        OR c.updated_at IS DISTINCT FROM l.updated_at OR c.created_by IS DISTINCT FROM l.created_by
        OR c.updated_by IS DISTINCT FROM l.updated_by) THEN 'values_differ'
    END AS issue
  FROM route_current c FULL OUTER JOIN latest l ON c.id = l.id)
SELECT id, issue FROM j WHERE issue IS NOT NULL
