WITH RECURSIVE posts AS (
    SELECT post_id, first(reply_to_id ORDER BY message_seq) AS parent_id
    FROM {{decoded_posts}}
    GROUP BY post_id
),
threads(post_id, root_id, depth) AS (
    SELECT post_id, post_id, 0 FROM posts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT post_id FROM posts)
    UNION ALL
    SELECT posts.post_id, root_id, depth + 1 FROM posts JOIN threads ON parent_id = threads.post_id
)
SELECT post_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM posts LEFT JOIN threads USING (post_id)
