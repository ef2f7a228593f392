-- Latest appended row of each post (ties at the latest time broken by the largest content), with its row count.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY unique_id) AS n_rows,
         row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC NULLS LAST, category DESC NULLS LAST,
           "index" DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST, follower_count DESC NULLS LAST,
           tag_list DESC NULLS LAST, is_image_or_video DESC NULLS LAST, image_src DESC NULLS LAST,
           downloaded DESC NULLS LAST, save_location DESC NULLS LAST, count_of_tags DESC NULLS LAST) AS rn
  FROM stream_store WHERE unique_id IS NOT NULL
)
SELECT unique_id, "timestamp" AS last_ts, n_rows, category, "index", title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, count_of_tags
FROM r WHERE rn = 1
