-- Cleaned landing zone: one row per unique_id (latest last_modified, then larger object_key).
WITH parsed AS (
  SELECT object_key, last_modified, CAST(body AS JSON) AS j
  FROM landing_objects
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), typed AS (
  SELECT
    object_key, last_modified,
    CASE WHEN json_type(j, '$.unique_id') = 'VARCHAR' THEN json_extract_string(j, '$.unique_id') END AS unique_id,
    CASE WHEN json_type(j, '$.category') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract_string(j, '$.category') END AS category,
    CASE WHEN json_type(j, '$.index') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(json_extract_string(j, '$.index') AS INTEGER)
         WHEN json_type(j, '$.index') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.index'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.index') AS INTEGER) END AS "index",
    CASE WHEN json_type(j, '$.title') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract_string(j, '$.title') END AS title,
    CASE WHEN json_type(j, '$.description') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract_string(j, '$.description') END AS description,
    CASE WHEN json_type(j, '$.follower_count') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract_string(j, '$.follower_count') END AS follower_count,
    CASE WHEN json_type(j, '$.tag_list') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract_string(j, '$.tag_list') END AS tag_list,
    CASE WHEN json_type(j, '$.is_image_or_video') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract_string(j, '$.is_image_or_video') END AS is_image_or_video,
    CASE WHEN json_type(j, '$.image_src') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract_string(j, '$.image_src') END AS image_src,
    CASE WHEN json_type(j, '$.downloaded') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(json_extract_string(j, '$.downloaded') AS INTEGER)
         WHEN json_type(j, '$.downloaded') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.downloaded'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.downloaded') AS INTEGER) END AS downloaded,
    CASE WHEN json_type(j, '$.save_location') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract_string(j, '$.save_location') END AS save_location
  FROM parsed
), latest AS (
  SELECT * FROM typed
  WHERE unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY last_modified DESC, object_key DESC) = 1
)
SELECT
  unique_id,
  category,
  CAST(CASE WHEN tag_list IS NULL THEN -1 ELSE length(tag_list) - length(replace(tag_list, ',', '')) + 1 END AS INTEGER) AS count_of_tags,
  description,
  downloaded,
  follower_count,
  image_src,
  replace(replace(is_image_or_video, 'image', 'i'), 'video', 'v') AS is_image_or_video,
  save_location,
  "index" AS source_index,
  regexp_split_to_array(tag_list, ',[ \t\n\x0B\f\r]*') AS tag_list,
  title
FROM latest
