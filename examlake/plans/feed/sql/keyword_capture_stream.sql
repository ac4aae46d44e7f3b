SELECT DISTINCT message_seq, post_id, post_text, payload FROM {{term_mentions}}
