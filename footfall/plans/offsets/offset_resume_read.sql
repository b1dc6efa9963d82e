SELECT DISTINCT partition_id, msg_offset, msg_value, arrived_at
FROM app_log JOIN job_offsets USING (partition_id)
WHERE topic = 'ODS_BASE_LOG' AND msg_offset >= until_offset
