-- Append table after the permissive stream with its clock fixed at 2026-06-01 00:00 UTC.
WITH m AS (
  SELECT CASE WHEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' THEN TRY_CAST(decode(value) AS JSON) END AS j
  FROM upload_messages
), d AS (
  SELECT
    CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') WHEN json_type(j, '$.category') <> 'NULL' THEN CAST(json_extract(j, '$.category') AS VARCHAR) END AS category,
    CASE WHEN json_type(j, '$.index') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(json_extract_string(j, '$.index') AS INTEGER) END AS "index",
    CASE WHEN json_type(j, '$.unique_id') = 'VARCHAR' THEN json_extract_string(j, '$.unique_id') WHEN json_type(j, '$.unique_id') <> 'NULL' THEN CAST(json_extract(j, '$.unique_id') AS VARCHAR) END AS unique_id,
    CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') WHEN json_type(j, '$.title') <> 'NULL' THEN CAST(json_extract(j, '$.title') AS VARCHAR) END AS title,
    CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') WHEN json_type(j, '$.description') <> 'NULL' THEN CAST(json_extract(j, '$.description') AS VARCHAR) END AS description,
    CASE WHEN json_type(j, '$.follower_count') = 'VARCHAR' THEN json_extract_string(j, '$.follower_count') WHEN json_type(j, '$.follower_count') <> 'NULL' THEN CAST(json_extract(j, '$.follower_count') AS VARCHAR) END AS follower_count,
    CASE WHEN json_type(j, '$.tag_list') = 'VARCHAR' THEN json_extract_string(j, '$.tag_list') WHEN json_type(j, '$.tag_list') <> 'NULL' THEN CAST(json_extract(j, '$.tag_list') AS VARCHAR) END AS tag_list,
    CASE WHEN json_type(j, '$.is_image_or_video') = 'VARCHAR' THEN json_extract_string(j, '$.is_image_or_video') WHEN json_type(j, '$.is_image_or_video') <> 'NULL' THEN CAST(json_extract(j, '$.is_image_or_video') AS VARCHAR) END AS is_image_or_video,
    CASE WHEN json_type(j, '$.image_src') = 'VARCHAR' THEN json_extract_string(j, '$.image_src') WHEN json_type(j, '$.image_src') <> 'NULL' THEN CAST(json_extract(j, '$.image_src') AS VARCHAR) END AS image_src,
    CASE WHEN json_type(j, '$.downloaded') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(json_extract_string(j, '$.downloaded') AS INTEGER) END AS downloaded,
    CASE WHEN json_type(j, '$.save_location') = 'VARCHAR' THEN json_extract_string(j, '$.save_location') WHEN json_type(j, '$.save_location') <> 'NULL' THEN CAST(json_extract(j, '$.save_location') AS VARCHAR) END AS save_location
  FROM m
)
SELECT category, "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location, count_of_tags, "timestamp" FROM stream_store
UNION ALL
SELECT category, "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location, CAST(CASE WHEN tag_list IS NULL THEN -1 ELSE length(tag_list) - length(replace(tag_list, ',', '')) + 1 END AS INTEGER) AS count_of_tags, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS "timestamp"
FROM d
