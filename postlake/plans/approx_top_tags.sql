-- The 20 tags carried by the most rows (exact counts).
WITH s AS (SELECT list_distinct(regexp_split_to_array(tag_list, ',[ \t\n\x0B\f\r]*')) AS tags FROM stream_store WHERE tag_list IS NOT NULL),
t AS (SELECT unnest(tags) AS tag FROM s),
c AS (SELECT tag, count(*) AS n FROM t GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag ASC) AS INTEGER) AS "rank", tag, CAST(n AS DOUBLE) AS approx_rows
FROM c ORDER BY n DESC, tag ASC LIMIT 20
