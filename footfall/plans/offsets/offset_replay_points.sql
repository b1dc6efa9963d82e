WITH points AS (
    SELECT topic, partition_id, arrival_date, min(min(msg_offset))
        OVER (PARTITION BY topic, partition_id ORDER BY arrival_date DESC) AS start_offset
    FROM messages
    GROUP BY topic, partition_id, arrival_date
)
SELECT topic, partition_id, arrival_date::VARCHAR AS arrival_day, start_offset,
    count(DISTINCT msg_offset) AS replayed_records
FROM points JOIN app_log USING (topic, partition_id)
WHERE msg_offset >= start_offset
GROUP BY ALL
