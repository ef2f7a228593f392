-- Posts and rows carrying each tag of the append table.
WITH s AS (
  SELECT unique_id, list_distinct(regexp_split_to_array(tag_list, ',[ \t\n\x0B\f\r]*')) AS tags
  FROM stream_store WHERE unique_id IS NOT NULL AND tag_list IS NOT NULL
), t AS (SELECT unique_id, unnest(tags) AS tag FROM s)
SELECT tag, count(DISTINCT unique_id) AS n_posts, count(*) AS n_rows FROM t GROUP BY tag
