SELECT message_seq, m.kind, if(m.kind = 'delete', m.deleted_id, p.post_id) AS post_id,
    p.posted_at, p.author_id, p.lang, p.post_text, p.reply_to_id, p.repost_of_id, p.hashtags
FROM {{decoded_messages}} m LEFT JOIN {{decoded_posts}} p USING (message_seq)
