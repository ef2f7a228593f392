-- Presence of each post in the keyed table, and its rows, versions and last time in the append table.
WITH s AS (
  SELECT unique_id, count(*) AS stream_rows,
         count(DISTINCT (category, "index", unique_id, title, description, follower_count, tag_list,
                         is_image_or_video, image_src, downloaded, save_location)) AS stream_versions,
         max("timestamp") AS last_stream_ts
  FROM stream_store WHERE unique_id IS NOT NULL GROUP BY unique_id
), k AS (SELECT DISTINCT unique_id FROM keyed_posts)
SELECT coalesce(k.unique_id, s.unique_id) AS unique_id, k.unique_id IS NOT NULL AS in_keyed,
       coalesce(s.stream_rows, 0) AS stream_rows, coalesce(s.stream_versions, 0) AS stream_versions,
       s.last_stream_ts,
       CASE WHEN k.unique_id IS NOT NULL AND s.unique_id IS NOT NULL THEN 'both'
            WHEN k.unique_id IS NOT NULL THEN 'keyed_only' ELSE 'stream_only' END AS status
FROM k FULL OUTER JOIN s ON k.unique_id = s.unique_id
