-- Seeded draws of source rows by position (with replacement), accepted ones only.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY "index" NULLS FIRST, unique_id NULLS FIRST, category NULLS FIRST, title NULLS FIRST, description NULLS FIRST, follower_count NULLS FIRST, tag_list NULLS FIRST, is_image_or_video NULLS FIRST, image_src NULLS FIRST, downloaded NULLS FIRST, save_location NULLS FIRST) - 1 AS position FROM source_posts
), draws AS (
  SELECT d AS draw, CAST(CAST(('0x' || substr(md5('100:' || CAST(d AS VARCHAR)), 1, 15)) AS UBIGINT) % 11001 AS BIGINT) AS position
  FROM (SELECT unnest(range(0, (SELECT count(*) FROM source_posts))) AS d)
)
SELECT d.draw, d.position, n.category, CAST(n."index" AS INTEGER) AS "index", n.unique_id, n.title, n.description,
       n.follower_count, n.tag_list, n.is_image_or_video, n.image_src, n.downloaded, n.save_location
FROM draws d JOIN numbered n ON n.position = d.position
WHERE n.category IS NOT NULL AND n."index" IS NOT NULL AND n.unique_id IS NOT NULL AND n.title IS NOT NULL AND n.description IS NOT NULL AND n.follower_count IS NOT NULL AND n.tag_list IS NOT NULL AND n.is_image_or_video IS NOT NULL AND n.image_src IS NOT NULL AND n.downloaded IS NOT NULL AND n.save_location IS NOT NULL AND n."index" BETWEEN -2147483648 AND 2147483647
