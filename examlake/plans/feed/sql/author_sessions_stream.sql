WITH pauses AS (
    SELECT author_id, post_id, posted_at,
        posted_at - lag(posted_at) OVER (PARTITION BY author_id ORDER BY posted_at) AS pause
    FROM {{decoded_posts}}
    WHERE author_id IS NOT NULL AND posted_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY author_id ORDER BY posted_at) AS session_no
    FROM pauses
)
SELECT author_id, min(posted_at) AS session_start, max(posted_at) AS session_end,
    count(DISTINCT post_id) AS n_posts
FROM numbered
GROUP BY author_id, session_no
