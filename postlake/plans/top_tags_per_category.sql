-- The ten tags with the most distinct posts in each category.
WITH s AS (
  SELECT category, unique_id, list_distinct(regexp_split_to_array(tag_list, ',[ \t\n\x0B\f\r]*')) AS tags
  FROM stream_store WHERE category IS NOT NULL AND unique_id IS NOT NULL AND tag_list IS NOT NULL
), t AS (SELECT category, unique_id, unnest(tags) AS tag FROM s),
c AS (SELECT category, tag, count(DISTINCT unique_id) AS n_posts FROM t GROUP BY category, tag),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n_posts DESC, tag ASC) AS rk FROM c)
SELECT category, CAST(rk AS INTEGER) AS "rank", tag, n_posts FROM r WHERE rk <= 10
