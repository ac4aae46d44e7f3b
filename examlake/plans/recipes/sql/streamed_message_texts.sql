SELECT message_seq, received_at, json_extract_string(doc, '$.text') AS text,
    json_extract_string(doc, '$.lang') AS lang
FROM {{message_documents}}
WHERE json_type(doc) = 'OBJECT'
