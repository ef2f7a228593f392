-- Rows, distinct posts and time range per category of the append table.
SELECT category, count(*) AS n_rows, count(DISTINCT unique_id) AS n_posts,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM stream_store GROUP BY category
