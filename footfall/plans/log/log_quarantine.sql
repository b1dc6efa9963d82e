SELECT DISTINCT topic, partition_id, msg_offset, reason, msg_value
FROM messages
WHERE reason IS NOT NULL
