-- Offsets, gaps, exact repeats, time range and empty payloads per topic partition.
SELECT "topic", "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(DISTINCT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN "offset" END) AS n_null_values
FROM upload_messages GROUP BY "topic", "partition"
