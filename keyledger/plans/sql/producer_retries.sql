WITH r AS (SELECT DISTINCT seq, key, value FROM route_feed WHERE value IS NOT NULL),
     f AS (SELECT key, value, min(seq) AS first_seq FROM r GROUP BY key, value)
SELECT r.seq, f.first_seq
FROM r JOIN f ON r.key IS NOT DISTINCT FROM f.key AND r.value = f.value
WHERE r.seq > f.first_seq
