SELECT DISTINCT seq, topic_partition, source_offset, ingest_ts, key, value FROM route_feed
