WITH seen AS (
    SELECT group_id, topic, partition_id, reset_policy, msg_offset, arrived_at
    FROM subscriptions JOIN app_log USING (topic)
), first_run AS (
    SELECT group_id, topic, 1 AS run_no, partition_id, list(DISTINCT msg_offset) AS offsets,
        coalesce(stored.until_offset,
            if(reset_policy = 'earliest', min(msg_offset), max(msg_offset) + 1)) AS from_offset,
        greatest(from_offset, max(msg_offset) + 1) AS reached
    FROM seen LEFT JOIN stored_offsets AS stored USING (topic, group_id, partition_id)
    WHERE arrived_at < TIMESTAMPTZ '2024-03-07 00:00:00+00'
    GROUP BY group_id, topic, partition_id, reset_policy, stored.until_offset
), second_run AS (
    SELECT group_id, topic, 2, partition_id, list(DISTINCT msg_offset),
        coalesce(reached,
            if(reset_policy = 'earliest', min(msg_offset), max(msg_offset) + 1)) AS resumed,
        greatest(resumed, max(msg_offset) + 1)
    FROM seen LEFT JOIN first_run USING (topic, group_id, partition_id)
    GROUP BY group_id, topic, partition_id, reset_policy, reached
)
SELECT group_id, topic, run_no, partition_id, from_offset, reached AS until_offset,
    len([place FOR place IN offsets IF place >= from_offset]) AS records
FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
