SELECT author_id, screen_name, followers_count,
    min(posted_at) OVER (PARTITION BY author_id) AS first_seen, posted_at AS last_seen
FROM {{decoded_posts}}
WHERE author_id IS NOT NULL AND posted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY posted_at DESC, message_seq DESC) = 1
