-- First null field (or out-of-range index) of every source row.
WITH v AS (
  SELECT "index", unique_id,
    CASE WHEN category IS NULL THEN 'missing'
       WHEN "index" IS NULL THEN 'missing' WHEN "index" NOT BETWEEN -2147483648 AND 2147483647 THEN 'range'
       WHEN unique_id IS NULL THEN 'missing'
       WHEN title IS NULL THEN 'missing'
       WHEN description IS NULL THEN 'missing'
       WHEN follower_count IS NULL THEN 'missing'
       WHEN tag_list IS NULL THEN 'missing'
       WHEN is_image_or_video IS NULL THEN 'missing'
       WHEN image_src IS NULL THEN 'missing'
       WHEN downloaded IS NULL THEN 'missing'
       WHEN save_location IS NULL THEN 'missing' END AS reason,
    CASE WHEN category IS NULL THEN 'category'
       WHEN "index" IS NULL OR "index" NOT BETWEEN -2147483648 AND 2147483647 THEN 'index'
       WHEN unique_id IS NULL THEN 'unique_id'
       WHEN title IS NULL THEN 'title'
       WHEN description IS NULL THEN 'description'
       WHEN follower_count IS NULL THEN 'follower_count'
       WHEN tag_list IS NULL THEN 'tag_list'
       WHEN is_image_or_video IS NULL THEN 'is_image_or_video'
       WHEN image_src IS NULL THEN 'image_src'
       WHEN downloaded IS NULL THEN 'downloaded'
       WHEN save_location IS NULL THEN 'save_location' END AS field
  FROM source_posts
)
SELECT "index", unique_id, field IS NULL AS accepted, reason, field FROM v
