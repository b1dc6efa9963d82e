SELECT partition_id, stop_offset,
    count(*) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS records_before,
    count(reason) AS invalid_records,
    count(*) FILTER (reason IS NULL AND msg_offset > stop_offset) AS blocked_records
FROM (
    SELECT DISTINCT partition_id, msg_offset, reason,
        min(msg_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_id) AS stop_offset
    FROM messages
    WHERE topic = 'ODS_BASE_LOG'
)
GROUP BY partition_id, stop_offset
