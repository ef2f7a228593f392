-- image_src values carried by two or more distinct posts in the source table.
SELECT image_src, count(DISTINCT unique_id) AS n_posts, count(*) AS n_rows, min("index") AS min_index
FROM source_posts
WHERE image_src IS NOT NULL AND image_src <> '' AND unique_id IS NOT NULL
GROUP BY image_src HAVING count(DISTINCT unique_id) >= 2
