-- The message topic copied to its mirror topic.
SELECT DISTINCT ON (topic, partition_id, log_offset) topic, partition_id, log_offset,
       'inbound.messages.copy' AS out_topic, msg_key, message, event_ts
FROM text_messages WHERE topic = 'inbound.messages'
