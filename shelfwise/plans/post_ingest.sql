-- One row per post id with the author's screen name.
SELECT DISTINCT ON (id) id, "user".screen_name AS screen_name, full_text FROM posts
