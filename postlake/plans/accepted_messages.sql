-- Typed post rows of accepted messages.
WITH msgs AS (
  SELECT DISTINCT ON ("topic", "partition", "offset") "topic", "partition", "offset", "timestamp", value
  FROM upload_messages
), parsed AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
  FROM msgs
), problems AS (
  SELECT *,
    CASE WHEN json_type(j, '$.category') IS NULL OR json_type(j, '$.category') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.category') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_category,
    CASE WHEN json_type(j, '$.index') IS NULL OR json_type(j, '$.index') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.index') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN CASE WHEN TRY_CAST(json_extract_string(j, '$.index') AS INTEGER) IS NULL THEN 'range' END
         WHEN json_type(j, '$.index') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.index'), '-?[0-9]+') THEN CASE WHEN TRY_CAST(json_extract_string(j, '$.index') AS INTEGER) IS NULL THEN 'range' END
         ELSE 'type' END AS p_index,
    CASE WHEN json_type(j, '$.unique_id') IS NULL OR json_type(j, '$.unique_id') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.unique_id') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_unique_id,
    CASE WHEN json_type(j, '$.title') IS NULL OR json_type(j, '$.title') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.title') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_title,
    CASE WHEN json_type(j, '$.description') IS NULL OR json_type(j, '$.description') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.description') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_description,
    CASE WHEN json_type(j, '$.follower_count') IS NULL OR json_type(j, '$.follower_count') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.follower_count') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_follower_count,
    CASE WHEN json_type(j, '$.tag_list') IS NULL OR json_type(j, '$.tag_list') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.tag_list') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_tag_list,
    CASE WHEN json_type(j, '$.is_image_or_video') IS NULL OR json_type(j, '$.is_image_or_video') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.is_image_or_video') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_is_image_or_video,
    CASE WHEN json_type(j, '$.image_src') IS NULL OR json_type(j, '$.image_src') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.image_src') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_image_src,
    CASE WHEN json_type(j, '$.downloaded') IS NULL OR json_type(j, '$.downloaded') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.downloaded') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN CASE WHEN TRY_CAST(json_extract_string(j, '$.downloaded') AS INTEGER) IS NULL THEN 'range' END
         WHEN json_type(j, '$.downloaded') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.downloaded'), '-?[0-9]+') THEN CASE WHEN TRY_CAST(json_extract_string(j, '$.downloaded') AS INTEGER) IS NULL THEN 'range' END
         ELSE 'type' END AS p_downloaded,
    CASE WHEN json_type(j, '$.save_location') IS NULL OR json_type(j, '$.save_location') = 'NULL' THEN 'missing'
         WHEN json_type(j, '$.save_location') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'type' END AS p_save_location
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), checked AS (
  SELECT m."topic", m."partition", m."offset", m."timestamp",
    CASE WHEN m.j IS NULL THEN 'malformed'
         WHEN json_type(m.j) <> 'OBJECT' THEN 'not_object'
         ELSE coalesce(p.p_category, p.p_index, p.p_unique_id, p.p_title, p.p_description, p.p_follower_count, p.p_tag_list, p.p_is_image_or_video, p.p_image_src, p.p_downloaded, p.p_save_location) END AS reason,
    CASE WHEN p.p_category IS NOT NULL THEN 'category'
         WHEN p.p_index IS NOT NULL THEN 'index'
         WHEN p.p_unique_id IS NOT NULL THEN 'unique_id'
         WHEN p.p_title IS NOT NULL THEN 'title'
         WHEN p.p_description IS NOT NULL THEN 'description'
         WHEN p.p_follower_count IS NOT NULL THEN 'follower_count'
         WHEN p.p_tag_list IS NOT NULL THEN 'tag_list'
         WHEN p.p_is_image_or_video IS NOT NULL THEN 'is_image_or_video'
         WHEN p.p_image_src IS NOT NULL THEN 'image_src'
         WHEN p.p_downloaded IS NOT NULL THEN 'downloaded'
         WHEN p.p_save_location IS NOT NULL THEN 'save_location' END AS field
  FROM parsed m LEFT JOIN problems p USING ("topic", "partition", "offset")
), accepted AS (
  SELECT p."topic", p."partition", p."offset", p."timestamp",
    json_extract_string(j, '$.category') AS category,
    TRY_CAST(json_extract_string(j, '$.index') AS INTEGER) AS "index",
    json_extract_string(j, '$.unique_id') AS unique_id,
    json_extract_string(j, '$.title') AS title,
    json_extract_string(j, '$.description') AS description,
    json_extract_string(j, '$.follower_count') AS follower_count,
    json_extract_string(j, '$.tag_list') AS tag_list,
    json_extract_string(j, '$.is_image_or_video') AS is_image_or_video,
    json_extract_string(j, '$.image_src') AS image_src,
    TRY_CAST(json_extract_string(j, '$.downloaded') AS INTEGER) AS downloaded,
    json_extract_string(j, '$.save_location') AS save_location
  FROM problems p JOIN checked c USING ("topic", "partition", "offset")
  WHERE c.reason IS NULL
)
SELECT "partition", "offset", "timestamp", category, "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location FROM accepted
