-- Per processing time: rows whose content was already appended at an earlier time.
WITH s AS (
  SELECT *, min("timestamp") OVER (PARTITION BY category, "index", unique_id, title, description, follower_count,
                                   tag_list, is_image_or_video, image_src, downloaded, save_location, count_of_tags) AS first_ts
  FROM stream_store WHERE "timestamp" IS NOT NULL
)
SELECT "timestamp", count(*) AS n_rows, count(*) FILTER (WHERE "timestamp" > first_ts) AS n_replayed,
       count(*) = count(*) FILTER (WHERE "timestamp" > first_ts) AS all_replayed
FROM s GROUP BY "timestamp"
