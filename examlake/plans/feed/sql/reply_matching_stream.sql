WITH posts AS {{decoded_posts}}
SELECT DISTINCT reply.post_id AS reply_id, parent.post_id AS parent_id,
    epoch_ms(reply.posted_at) - epoch_ms(parent.posted_at) AS delay_ms
FROM posts reply JOIN posts parent ON reply.reply_to_id = parent.post_id
WHERE reply_id <> parent_id AND delay_ms BETWEEN 0 AND 3600000
