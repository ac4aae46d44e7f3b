-- Every message with its kind and fields. A JSON integer is the only value whose text is all digits.
WITH extracted AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+')
                THEN try_cast(value::VARCHAR AS BIGINT) END
            FOR value IN json_extract(doc, [
                '$.id', '$.delete.status.id', '$.limit.track', '$.user.id',
                '$.user.followers_count', '$.in_reply_to_status_id', '$.retweeted_status.id',
                '$.retweeted_status.user.id'
            ])
        ] AS integers,
        [
            CASE WHEN json_type(value) = 'VARCHAR' THEN json_extract_string(value, '$') END
            FOR value IN json_extract(doc, [
                '$.text', '$.lang', '$.user.screen_name', '$.timestamp_ms'
            ])
        ] AS strings
    FROM {{message_documents}}
)
SELECT message_seq, received_at, payload, doc,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN integers[1] IS NOT NULL AND strings[1] IS NOT NULL THEN 'post'
        WHEN integers[2] IS NOT NULL THEN 'delete'
        WHEN integers[3] IS NOT NULL THEN 'limit'
        ELSE 'other'
    END AS kind,
    integers[1] AS post_id, integers[2] AS deleted_id, integers[4] AS author_id,
    integers[5] AS followers_count, integers[6] AS reply_to_id, integers[7] AS repost_of_id,
    integers[8] AS repost_of_author_id,
    strings[1] AS post_text, strings[2] AS lang, strings[3] AS screen_name,
    CASE
        WHEN regexp_full_match(strings[4], '[0-9]{13}') THEN epoch_ms(strings[4]::BIGINT)
    END AS posted_at,
    coalesce([
        json_extract_string(tag, '$')
        FOR tag IN json_extract(doc, '$.entities.hashtags[*].text') IF json_type(tag) = 'VARCHAR'
    ], []) AS hashtags
FROM extracted
