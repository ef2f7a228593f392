-- Processing time of each micro-batch minus the newest create time of the messages it read.
WITH batches AS (
  SELECT DISTINCT "timestamp" FROM stream_store WHERE "timestamp" IS NOT NULL
), newest AS (
  SELECT p."timestamp", max(m."timestamp") AS newest_message_ts
  FROM stream_progress p JOIN upload_messages m
    ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" >= p.start_offset AND m."offset" < p.end_offset
  GROUP BY 1
)
SELECT "timestamp", newest_message_ts, epoch_us("timestamp") - epoch_us(newest_message_ts) AS lag_us
FROM batches LEFT JOIN newest USING ("timestamp")
