SELECT topic, group_id, partition_id, until_offset, max(msg_offset) + 1 AS end_offset,
    count(DISTINCT msg_offset) FILTER (msg_offset >= until_offset) AS unread_records,
    min(arrived_at) FILTER (msg_offset >= until_offset) AS oldest_unread_at
FROM stored_offsets LEFT JOIN app_log USING (topic, partition_id)
GROUP BY topic, group_id, partition_id, until_offset
