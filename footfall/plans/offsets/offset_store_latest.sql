SELECT topic, group_id, partition_id, until_offset, commit_id, committed_at,
    count(*) OVER entry AS commits
FROM offset_commits
WINDOW entry AS (PARTITION BY topic, group_id, partition_id)
QUALIFY commit_id = max(commit_id) OVER entry
