WITH RECURSIVE found(message_seq, received_at, field_path, value) AS (
    SELECT message_seq, received_at, NULL::VARCHAR, doc::JSON
    FROM {{message_documents}}
    WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT message_seq, received_at,
        if(name IS NULL, field_path || '[]', concat(field_path || '.', name)), inner_value
    FROM (
        SELECT *, unnest(json_keys(value)) AS name,
            unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS inner_value
        FROM found
    )
)
SELECT field_path,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS json_type,
    count(DISTINCT message_seq) AS n_messages, min(received_at) AS first_seen
FROM found
WHERE field_path IS NOT NULL
GROUP BY ALL
