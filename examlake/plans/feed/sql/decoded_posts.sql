SELECT * FROM {{decoded_messages}} WHERE kind = 'post'
