-- Landed objects the batch load cannot use, with the reason.
WITH o AS (
  SELECT object_key, size_bytes, TRY_CAST(body AS JSON) AS j FROM landing_objects
)
SELECT object_key,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_key' END AS reason,
       size_bytes
FROM o
WHERE j IS NULL OR json_type(j) <> 'OBJECT' OR json_type(j, '$.unique_id') IS DISTINCT FROM 'VARCHAR'
