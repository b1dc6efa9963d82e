SELECT replace(dt, '-', '') AS index_day, mid, uid, ar, ch, vc, dt, hr, ts,
    device_days.index_day AS old_index_day, old_indexes
FROM device_days
JOIN (
    SELECT dt, mid, count(DISTINCT index_day) AS old_indexes FROM index_writes GROUP BY ALL
) USING (dt, mid)
