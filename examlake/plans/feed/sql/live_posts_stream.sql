SELECT post_id, message_seq, author_id, posted_at, post_text
FROM {{decoded_posts}}
WHERE post_id NOT IN (SELECT deleted_id FROM {{decoded_messages}} WHERE kind = 'delete')
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY message_seq) = 1
