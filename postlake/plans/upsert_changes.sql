-- What the keyed load does to each key: insert, update, unchanged or kept.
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
), cleaned AS (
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
  CAST(to_json(regexp_split_to_array(tag_list, ',[ \t\n\x0B\f\r]*')) AS VARCHAR) AS tag_list,
  title
FROM latest
), compared AS (
  SELECT coalesce(b.unique_id, a.unique_id) AS unique_id, b.unique_id IS NOT NULL AS present, a.unique_id IS NOT NULL AS loaded,
         CASE WHEN b.category IS NOT DISTINCT FROM a.category THEN 0 ELSE 1 END
         + CASE WHEN b.count_of_tags IS NOT DISTINCT FROM a.count_of_tags THEN 0 ELSE 1 END
         + CASE WHEN b.description IS NOT DISTINCT FROM a.description THEN 0 ELSE 1 END
         + CASE WHEN b.downloaded IS NOT DISTINCT FROM a.downloaded THEN 0 ELSE 1 END
         + CASE WHEN b.follower_count IS NOT DISTINCT FROM a.follower_count THEN 0 ELSE 1 END
         + CASE WHEN b.image_src IS NOT DISTINCT FROM a.image_src THEN 0 ELSE 1 END
         + CASE WHEN b.is_image_or_video IS NOT DISTINCT FROM a.is_image_or_video THEN 0 ELSE 1 END
         + CASE WHEN b.save_location IS NOT DISTINCT FROM a.save_location THEN 0 ELSE 1 END
         + CASE WHEN b.source_index IS NOT DISTINCT FROM a.source_index THEN 0 ELSE 1 END
         + CASE WHEN b.tag_list IS NOT DISTINCT FROM a.tag_list THEN 0 WHEN json_type(TRY_CAST(b.tag_list AS JSON)) = 'ARRAY' AND json_type(TRY_CAST(a.tag_list AS JSON)) = 'ARRAY' AND json(TRY_CAST(b.tag_list AS JSON)) = json(TRY_CAST(a.tag_list AS JSON)) THEN 0 ELSE 1 END
         + CASE WHEN b.title IS NOT DISTINCT FROM a.title THEN 0 ELSE 1 END AS n_diff
  FROM keyed_posts b FULL OUTER JOIN cleaned a ON b.unique_id = a.unique_id
)
SELECT unique_id,
       CASE WHEN NOT present THEN 'insert' WHEN NOT loaded THEN 'kept' WHEN n_diff > 0 THEN 'update' ELSE 'unchanged' END AS action,
       CAST(CASE WHEN NOT present THEN 11 WHEN NOT loaded THEN 0 ELSE n_diff END AS INTEGER) AS n_changed_columns
FROM compared
