-- Distinct posts per category and short media code, and their share of the category.
WITH s AS (
  SELECT category, replace(replace(is_image_or_video, 'image', 'i'), 'video', 'v') AS media_code, unique_id
  FROM stream_store WHERE unique_id IS NOT NULL
), p AS (SELECT category, media_code, count(DISTINCT unique_id) AS n_posts FROM s GROUP BY category, media_code),
c AS (SELECT category, count(DISTINCT unique_id) AS n FROM s GROUP BY category)
SELECT p.category, p.media_code, p.n_posts, p.n_posts / c.n AS share
FROM p JOIN c ON p.category IS NOT DISTINCT FROM c.category
