-- Keyed table after upserting the cleaned, valid source rows (largest index per unique_id).
WITH valid AS (
  SELECT DISTINCT * FROM source_posts
  WHERE category IS NOT NULL AND "index" IS NOT NULL AND unique_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL AND follower_count IS NOT NULL AND tag_list IS NOT NULL AND is_image_or_video IS NOT NULL AND image_src IS NOT NULL AND downloaded IS NOT NULL AND save_location IS NOT NULL AND "index" BETWEEN -2147483648 AND 2147483647
), latest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY "index" DESC, category DESC, title DESC, description DESC, follower_count DESC, tag_list DESC, is_image_or_video DESC, image_src DESC, downloaded DESC, save_location DESC) = 1
), cleaned AS (
  SELECT unique_id, category,
         CAST(length(tag_list) - length(replace(tag_list, ',', '')) + 1 AS INTEGER) AS count_of_tags,
         description, downloaded, follower_count, image_src,
         replace(replace(is_image_or_video, 'image', 'i'), 'video', 'v') AS is_image_or_video,
         save_location, CAST("index" AS INTEGER) AS source_index,
         CAST(to_json(regexp_split_to_array(tag_list, ',[ \t\n\x0B\f\r]*')) AS VARCHAR) AS tag_list,
         title
  FROM latest
)
SELECT * FROM cleaned
UNION ALL
SELECT k.unique_id, k.category, k.count_of_tags, k.description, k.downloaded, k.follower_count,
       k.image_src, k.is_image_or_video, k.save_location, k.source_index, k.tag_list, k.title
FROM keyed_posts k ANTI JOIN cleaned c ON k.unique_id = c.unique_id
