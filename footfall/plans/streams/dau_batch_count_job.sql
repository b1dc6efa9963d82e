SELECT to_timestamp(epoch_us(arrived_at) // 5000000 * 5) AS batch_start,
    count(*) FILTER (kind = 'opening') AS openings, count(*) FILTER (kind = 'passing') AS new_devices
FROM (
    SELECT arrived_at, 'message' AS kind FROM app_log WHERE topic = 'ODS_BASE_LOG'
    UNION ALL
    SELECT arrived_at, 'opening' FROM openings
    UNION ALL
    SELECT arrived_at, 'passing' FROM passing_openings
)
GROUP BY batch_start
