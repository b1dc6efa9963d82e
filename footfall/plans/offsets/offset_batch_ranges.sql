SELECT to_timestamp(epoch_us(arrived_at) // 5000000 * 5) AS batch_start, topic, partition_id,
    min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(DISTINCT msg_offset) AS records
FROM app_log
GROUP BY ALL
