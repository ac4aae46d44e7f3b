SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
    min(message_seq) AS first_seq, max(message_seq) AS last_seq,
    sum(strlen(payload))::BIGINT AS n_bytes
FROM feed_messages
WHERE NOT regexp_full_match(payload, '[ \t\r\n]*')
GROUP BY ALL
