SELECT dt, count(DISTINCT (partition_id, msg_offset)) AS openings, count(DISTINCT mid) AS devices,
    count(DISTINCT nullif(uid, '')) AS accounts,
    devices - count(DISTINCT mid) FILTER (uid <> '') AS guest_devices
FROM openings
GROUP BY dt
