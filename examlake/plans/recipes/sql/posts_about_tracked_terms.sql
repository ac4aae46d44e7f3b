SELECT message_seq, post_id, post_text FROM {{keyword_capture_stream}}
