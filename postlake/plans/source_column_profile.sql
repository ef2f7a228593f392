-- Nulls, empty strings and distinct values of each source column.
SELECT 'category' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE category IS NULL) AS n_null, CAST(count(*) FILTER (WHERE category = '') AS BIGINT) AS n_empty, count(DISTINCT category) AS n_distinct FROM source_posts
UNION ALL
SELECT 'index' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "index" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_empty, count(DISTINCT "index") AS n_distinct FROM source_posts
UNION ALL
SELECT 'unique_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE unique_id IS NULL) AS n_null, CAST(count(*) FILTER (WHERE unique_id = '') AS BIGINT) AS n_empty, count(DISTINCT unique_id) AS n_distinct FROM source_posts
UNION ALL
SELECT 'title' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE title IS NULL) AS n_null, CAST(count(*) FILTER (WHERE title = '') AS BIGINT) AS n_empty, count(DISTINCT title) AS n_distinct FROM source_posts
UNION ALL
SELECT 'description' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE description IS NULL) AS n_null, CAST(count(*) FILTER (WHERE description = '') AS BIGINT) AS n_empty, count(DISTINCT description) AS n_distinct FROM source_posts
UNION ALL
SELECT 'follower_count' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE follower_count IS NULL) AS n_null, CAST(count(*) FILTER (WHERE follower_count = '') AS BIGINT) AS n_empty, count(DISTINCT follower_count) AS n_distinct FROM source_posts
UNION ALL
SELECT 'tag_list' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE tag_list IS NULL) AS n_null, CAST(count(*) FILTER (WHERE tag_list = '') AS BIGINT) AS n_empty, count(DISTINCT tag_list) AS n_distinct FROM source_posts
UNION ALL
SELECT 'is_image_or_video' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE is_image_or_video IS NULL) AS n_null, CAST(count(*) FILTER (WHERE is_image_or_video = '') AS BIGINT) AS n_empty, count(DISTINCT is_image_or_video) AS n_distinct FROM source_posts
UNION ALL
SELECT 'image_src' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE image_src IS NULL) AS n_null, CAST(count(*) FILTER (WHERE image_src = '') AS BIGINT) AS n_empty, count(DISTINCT image_src) AS n_distinct FROM source_posts
UNION ALL
SELECT 'downloaded' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE downloaded IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_empty, count(DISTINCT downloaded) AS n_distinct FROM source_posts
UNION ALL
SELECT 'save_location' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE save_location IS NULL) AS n_null, CAST(count(*) FILTER (WHERE save_location = '') AS BIGINT) AS n_empty, count(DISTINCT save_location) AS n_distinct FROM source_posts
