SELECT date_trunc('hour', posted_at) AS hour_start, term, count(DISTINCT post_id) AS n_posts
FROM {{term_mentions}}
WHERE posted_at IS NOT NULL
GROUP BY ALL
