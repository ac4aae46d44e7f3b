SELECT received_at::DATE AS received_day, count(*) AS n_posts,
    count(*) FILTER (delay > 60) AS n_over_one_minute,
    count(*) FILTER (delay > 3600) AS n_over_one_hour,
    count(*) FILTER (delay > 86400) AS n_over_one_day,
    max(delay) AS longest_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(posted_at)) / 1e6 AS delay FROM {{decoded_posts}})
WHERE delay IS NOT NULL
GROUP BY ALL
