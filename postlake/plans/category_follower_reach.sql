-- Posts, known follower counts, their median and maximum per category of the keyed table.
WITH posts AS (
  SELECT category,
    CASE WHEN regexp_full_match(follower_count, '[0-9]+[kM]?')
         THEN TRY_CAST(TRY_CAST(rtrim(follower_count, 'kM') AS HUGEINT)
              * CASE right(follower_count, 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END AS BIGINT) END AS n
  FROM keyed_posts
)
SELECT category, count(*) AS n_posts, count(n) AS n_known, median(n) AS median_followers, max(n) AS max_followers
FROM posts GROUP BY category
