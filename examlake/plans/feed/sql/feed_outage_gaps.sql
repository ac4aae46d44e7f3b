SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT received_at FROM feed_messages)
QUALIFY gap_seconds > 600
