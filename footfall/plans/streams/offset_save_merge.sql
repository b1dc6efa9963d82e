SELECT topic, group_id, partition_id, coalesce(reached, stored.until_offset) AS until_offset,
    stored.until_offset AS previous_offset, reached IS NOT NULL AS saved
FROM stored_offsets AS stored
FULL JOIN (
    SELECT topic, 'dau_app_group' AS group_id, partition_id, max(msg_offset) + 1 AS reached
    FROM app_log WHERE topic = 'ODS_BASE_LOG' GROUP BY ALL
) USING (topic, group_id, partition_id)
