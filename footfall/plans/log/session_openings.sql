SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM openings
