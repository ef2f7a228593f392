-- Messages created earlier than some message at a lower offset of the same partition.
WITH msgs AS (
  SELECT DISTINCT ON ("topic", "partition", "offset") "topic", "partition", "offset", "timestamp"
  FROM upload_messages
), prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "topic", "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM msgs
)
SELECT "topic", "partition", "offset", "timestamp", prior_max_ts,
       epoch_us(prior_max_ts) - epoch_us("timestamp") AS behind_us
FROM prior WHERE "timestamp" < prior_max_ts
