SELECT DISTINCT seq, key, value FROM route_feed WHERE value IS NOT NULL
