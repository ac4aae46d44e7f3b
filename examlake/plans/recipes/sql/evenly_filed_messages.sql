SELECT * FROM feed_messages
