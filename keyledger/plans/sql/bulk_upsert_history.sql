WITH rows AS (
  SELECT b.*,
         epoch_us(departure_time) % 60000000 AS us_in_min
  FROM route_batches b),
keyed AS (
  SELECT *,
         substr(sha256(coalesce(airline, '') || '|' || coalesce(upper(source_airport), '') || '|'
                || coalesce(upper(destination_airport), '') || '|'
                || coalesce(strftime(departure_time, '%Y-%m-%dT%H:%M')
                   || CASE WHEN us_in_min <> 0 THEN ':' || lpad(CAST(us_in_min // 1000000 AS VARCHAR), 2, '0') ELSE '' END
                   || CASE WHEN us_in_min % 1000000 = 0 THEN ''
                           WHEN us_in_min % 1000 = 0 THEN '.' || lpad(CAST((us_in_min % 1000000) // 1000 AS VARCHAR), 3, '0')
                           ELSE '.' || lpad(CAST(us_in_min % 1000000 AS VARCHAR), 6, '0') END, '')), 1, 32) AS id
  FROM rows),
changes AS (
  SELECT batch_id, submitted_at, id, airline, upper(source_airport) AS source_airport,
         upper(destination_airport) AS destination_airport, code_share, coalesce(stops, 0) AS stops, equipment,
         departure_time
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY position DESC) AS rn FROM keyed)
  WHERE rn = 1),
ordered AS (
  SELECT c.*,
         s.id IS NOT NULL AS stored,
         s.airline AS s_airline, s.source_airport AS s_source, s.destination_airport AS s_destination,
         s.departure_time AS s_departure, s.created_at AS s_created_at, s.created_by AS s_created_by,
         s.version AS s_version, s.code_share AS s_code_share, s.stops AS s_stops, s.equipment AS s_equipment,
         row_number() OVER w AS k,
         lag(c.code_share) OVER w AS p_code_share, lag(c.stops) OVER w AS p_stops, lag(c.equipment) OVER w AS p_equipment,
         first_value(c.airline) OVER w AS f_airline, first_value(c.source_airport) OVER w AS f_source,
         first_value(c.destination_airport) OVER w AS f_destination, first_value(c.departure_time) OVER w AS f_departure,
         first_value(c.submitted_at) OVER w AS f_submitted
  FROM changes c LEFT JOIN route_current s ON c.id = s.id
  WINDOW w AS (PARTITION BY c.id ORDER BY c.submitted_at, c.batch_id)),
classified AS (
  SELECT *,
    CASE WHEN k = 1 AND NOT stored THEN 'insert'
         WHEN k = 1 AND (code_share IS DISTINCT FROM s_code_share OR stops IS DISTINCT FROM s_stops
                         OR equipment IS DISTINCT FROM s_equipment) THEN 'update'
         WHEN k > 1 AND (code_share IS DISTINCT FROM p_code_share OR stops IS DISTINCT FROM p_stops
                         OR equipment IS DISTINCT FROM p_equipment) THEN 'update'
         ELSE 'none' END AS change
  FROM ordered),
versioned AS (
  SELECT *, coalesce(s_version, 0)
            + sum(CASE WHEN change = 'update' THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY submitted_at, batch_id
                                                                       ROWS UNBOUNDED PRECEDING) AS version
  FROM classified),
revs AS (
  SELECT submitted_at, batch_id,
         (SELECT coalesce(max(rev), 0) FROM revision_info) + row_number() OVER (ORDER BY submitted_at, batch_id) AS rev
  FROM (SELECT DISTINCT submitted_at, batch_id FROM versioned WHERE change <> 'none'))
SELECT v.id, r.rev, CAST(CASE WHEN v.change = 'insert' THEN 0 ELSE 1 END AS SMALLINT) AS revtype,
       CASE WHEN stored THEN s_airline ELSE f_airline END AS airline,
       CASE WHEN stored THEN s_source ELSE f_source END AS source_airport,
       CASE WHEN stored THEN s_destination ELSE f_destination END AS destination_airport,
       v.code_share, v.stops, v.equipment,
       CASE WHEN stored THEN s_departure ELSE f_departure END AS departure_time,
       CASE WHEN stored THEN s_created_at ELSE f_submitted END AS created_at,
       v.submitted_at AS updated_at,
       CASE WHEN stored THEN s_created_by ELSE 'system' END AS created_by,
       'system' AS updated_by,
       v.version,
       epoch_us(v.submitted_at) // 1000 AS revtstmp,
       'system' AS username
FROM versioned v JOIN revs r ON v.submitted_at = r.submitted_at AND v.batch_id = r.batch_id
WHERE v.change <> 'none'
