SELECT topic, partition_id,
    lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS from_offset,
    msg_offset AS until_offset, until_offset - from_offset AS missing
FROM app_log
QUALIFY missing > 0
