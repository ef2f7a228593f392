-- Payloads held byte for byte at two or more distinct topic positions.
WITH msgs AS (
  SELECT DISTINCT ON ("topic", "partition", "offset") "topic", "partition", "offset", "timestamp", value
  FROM upload_messages
  WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT md5(value) AS value_md5, count(*) AS n_messages, CAST(count(DISTINCT "partition") AS INTEGER) AS n_partitions,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM msgs GROUP BY value HAVING count(*) >= 2
