-- Pairs of tags carried together by a row of the append table, by distinct posts.
WITH tags AS (
  SELECT DISTINCT unique_id, tag_list, unnest(regexp_split_to_array(tag_list, ',[ \t\n\x0B\f\r]*')) AS tag
  FROM stream_store WHERE unique_id IS NOT NULL AND tag_list IS NOT NULL
), per_tag AS (
  SELECT tag, count(DISTINCT unique_id) AS n FROM tags GROUP BY tag
), pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.unique_id) AS n_posts
  FROM tags a JOIN tags b ON a.unique_id = b.unique_id AND a.tag_list = b.tag_list AND a.tag < b.tag
  GROUP BY 1, 2
)
SELECT tag_a, tag_b, n_posts, n_posts / a.n AS share_a, n_posts / b.n AS share_b
FROM pairs JOIN per_tag a ON a.tag = tag_a JOIN per_tag b ON b.tag = tag_b
