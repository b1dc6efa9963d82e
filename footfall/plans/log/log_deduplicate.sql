SELECT topic, partition_id, msg_offset, arrived_at,
    count(DISTINCT (partition_id, msg_offset)) OVER message AS sends,
    count(*) OVER message AS deliveries
FROM app_log
WHERE msg_value IS NOT NULL
WINDOW message AS (PARTITION BY topic, msg_value)
QUALIFY row_number() OVER (message ORDER BY arrived_at, partition_id, msg_offset) = 1
