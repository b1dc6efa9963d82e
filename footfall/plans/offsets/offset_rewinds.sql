WITH backwards AS (
    SELECT *, lag(until_offset) OVER (PARTITION BY topic, group_id, partition_id ORDER BY commit_id)
        AS previous_offset
    FROM offset_commits
    QUALIFY until_offset < previous_offset
)
SELECT commit_id, topic, group_id, partition_id, previous_offset, until_offset,
    count(DISTINCT msg_offset) FILTER (msg_offset >= until_offset AND msg_offset < previous_offset)
        AS replayed_records
FROM backwards LEFT JOIN app_log USING (topic, partition_id)
GROUP BY commit_id, topic, group_id, partition_id, previous_offset, until_offset
