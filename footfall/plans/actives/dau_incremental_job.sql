SELECT mid, uid, ar, ch, vc, dt, hr, ts, arrival_date::VARCHAR AS load_day
FROM openings ANTI JOIN seen_devices USING (dt, mid)
QUALIFY row_number() OVER (
    PARTITION BY dt, mid ORDER BY arrival_date, ts, partition_id, msg_offset) = 1
