SELECT topic_partition,
       min(source_offset) AS min_offset,
       max(source_offset) AS max_offset,
       count(DISTINCT source_offset) AS distinct_offsets,
       max(source_offset) - min(source_offset) + 1 - count(DISTINCT source_offset) AS missing_offsets,
       count(*) - count(DISTINCT seq) AS replayed_rows
FROM route_feed
GROUP BY topic_partition
