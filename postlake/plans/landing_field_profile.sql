-- Top-level members of landed JSON objects by JSON kind, with their share of the objects.
WITH o AS (
  SELECT body FROM landing_objects WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), m AS (
  SELECT e."key" AS member,
         CASE e."type" WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                       WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' END AS kind
  FROM o, json_each(o.body) AS e
)
SELECT member, kind, count(*) AS n_objects, count(*) / (SELECT count(*) FROM o) AS share
FROM m GROUP BY member, kind
