SELECT group_id, topic, partition_id,
    coalesce(until_offset, CASE WHEN reset_policy = 'earliest' THEN low ELSE high END)
        AS start_offset,
    CASE WHEN until_offset IS NOT NULL THEN 'stored'
        WHEN reset_policy = 'earliest' THEN 'earliest' ELSE 'latest' END AS origin,
    start_offset BETWEEN low AND high AS in_range
FROM subscriptions
JOIN (
    SELECT topic, partition_id, min(msg_offset) AS low, max(msg_offset) + 1 AS high
    FROM app_log GROUP BY ALL
) USING (topic)
LEFT JOIN stored_offsets USING (group_id, topic, partition_id)
