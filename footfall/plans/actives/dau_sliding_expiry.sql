SELECT mid, uid, ar, ch, vc, dt, hr, ts, lifetime,
    row_number() OVER (PARTITION BY dt, mid ORDER BY lifetime) > 1 AS counted_before
FROM passing_openings
