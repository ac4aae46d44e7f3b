SELECT message_seq, json_extract_string(doc, '$.text') AS text,
    json_extract_string(doc, '$.lang') AS lang
FROM {{message_documents}}
