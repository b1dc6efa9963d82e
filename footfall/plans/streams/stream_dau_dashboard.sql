SELECT dt, hr, ar, ch, count(*) AS devices
FROM (
    SELECT * FROM openings
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY arrived_at, partition_id, msg_offset) = 1
)
GROUP BY ALL
