SELECT message_seq, received_at,
    CASE
        WHEN regexp_full_match(payload, '[ \t\r\n]*[0-9]{3}[ \t\r\n]*') THEN 'status_code'
        WHEN doc IS NOT NULL THEN 'not_object'
        ELSE 'invalid_json'
    END AS reason,
    payload
FROM {{decoded_messages}}
WHERE kind = 'malformed'
