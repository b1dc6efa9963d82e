SELECT mid, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT dt) AS active_days,
    first(ch ORDER BY ts, ch) FILTER (ch IS NOT NULL) AS first_ch,
    first(vc ORDER BY ts DESC, vc) FILTER (vc IS NOT NULL) AS last_vc,
    first(uid ORDER BY ts DESC, uid) FILTER (uid <> '') AS last_uid
FROM (
    SELECT mid, uid, ch, vc, dt, ts FROM index_writes
    UNION ALL
    SELECT mid, uid, ch, vc, dt, ts FROM openings
)
GROUP BY mid
