WITH rejects AS (
    SELECT DISTINCT partition_id, msg_offset, arrival_date::VARCHAR AS dt, msg_key AS mid
    FROM messages
    WHERE topic = 'ODS_BASE_LOG' AND reason IS NOT NULL
), actives AS (
    SELECT DISTINCT dt, mid, true AS active FROM openings
)
SELECT dt,
    count(DISTINCT mid) FILTER (active) AS devices,
    count(msg_offset) AS rejects,
    count(DISTINCT mid) FILTER (active IS NULL) AS hidden_devices,
    count(*) FILTER (mid IS NULL) AS unkeyed_rejects
FROM actives FULL JOIN rejects USING (dt, mid)
GROUP BY dt
