-- Distinct raw spellings of each category (compared in lower case with blanks trimmed) and its rows.
WITH s AS (
  SELECT lower(regexp_replace(category, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS category_key, category
  FROM source_posts WHERE category IS NOT NULL
)
SELECT category_key, count(DISTINCT category) AS n_spellings,
       array_to_string(list_sort(list_distinct(list(category))), '|') AS spellings, count(*) AS n_rows
FROM s GROUP BY category_key
