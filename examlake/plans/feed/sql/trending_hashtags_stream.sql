WITH uses AS (
    SELECT post_id, date_trunc('hour', posted_at) AS hour_start, lower(unnest(hashtags)) AS tag
    FROM {{decoded_posts}}
    WHERE posted_at IS NOT NULL
),
counts AS (
    SELECT hour_start - to_hours(back) AS window_start, tag, count(DISTINCT post_id) AS n_posts
    FROM (SELECT *, unnest(range(6)) AS back FROM uses)
    GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_posts DESC, tag)::INTEGER AS tag_rank,
    tag, n_posts
FROM counts
QUALIFY tag_rank <= 5
