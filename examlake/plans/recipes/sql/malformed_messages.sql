SELECT message_seq, reason AS fault, payload FROM {{feed_quarantine_stream}}
