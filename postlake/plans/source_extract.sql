-- The whole source table, every row once per occurrence.
SELECT category, "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location
FROM source_posts
