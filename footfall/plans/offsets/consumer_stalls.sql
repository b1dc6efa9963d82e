WITH silences AS (
    SELECT topic, group_id, committed_at AS stalled_at,
        lead(committed_at) OVER (PARTITION BY topic, group_id ORDER BY committed_at) AS resumed_at
    FROM (SELECT DISTINCT topic, group_id, committed_at FROM offset_commits)
), stalls AS (
    SELECT *, lead(stalled_at) OVER (PARTITION BY topic, group_id ORDER BY stalled_at) AS next_stall
    FROM silences
    WHERE epoch_us(coalesce(resumed_at, greatest(
        (SELECT max(arrived_at) FROM app_log), (SELECT max(committed_at) FROM offset_commits)
    ))) - epoch_us(stalled_at) >= 3600000000
), moves AS (
    SELECT topic, group_id, stalled_at, resumed_at, partition_id,
        last(until_offset ORDER BY committed_at, commit_id)
            FILTER (committed_at <= stalled_at) AS from_offset,
        first(until_offset ORDER BY committed_at, commit_id) FILTER (
            committed_at > stalled_at AND coalesce(committed_at <= next_stall, true)) AS to_offset
    FROM stalls JOIN offset_commits USING (topic, group_id)
    GROUP BY ALL
)
SELECT topic, group_id, stalled_at, resumed_at, sum((
    SELECT count(DISTINCT msg_offset) FROM app_log AS log
    WHERE log.topic = moves.topic AND log.partition_id = moves.partition_id
        AND msg_offset >= from_offset AND (msg_offset < to_offset OR resumed_at IS NULL)
))::BIGINT AS catch_up_records
FROM moves
GROUP BY topic, group_id, stalled_at, resumed_at
