-- Landing zone after landing the topic: each id's latest keyed message replaces its stored object.
WITH msgs AS (
  SELECT DISTINCT ON ("topic", "partition", "offset") "topic", "partition", "offset", "timestamp", value
  FROM upload_messages
), keyed_msgs AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS body,
         json_extract_string(TRY_CAST(decode(value) AS JSON), '$.unique_id') AS unique_id
  FROM msgs
  WHERE json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT'
    AND json_type(TRY_CAST(decode(value) AS JSON), '$.unique_id') = 'VARCHAR'
), landed AS (
  SELECT * FROM keyed_msgs
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), objects AS (
  SELECT regexp_replace(object_key, '\.json$', '') AS unique_id, object_key, body, last_modified FROM landing_objects
)
SELECT unique_id, body, "partition", "offset", "timestamp" FROM landed
UNION ALL
SELECT o.unique_id, o.body, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ)
FROM objects o ANTI JOIN landed l ON o.unique_id = l.unique_id
