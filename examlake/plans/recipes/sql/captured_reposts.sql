SELECT message_seq, post_id, post_text, payload
FROM {{decoded_posts}}
WHERE regexp_matches(post_text, '(^|[^\pL\pN_])[Rr][Tt]($|[^\pL\pN_])')
