WITH unread AS (
    SELECT DISTINCT openings.* FROM openings JOIN job_offsets USING (partition_id)
    WHERE msg_offset >= until_offset
), marked AS (
    SELECT *, coalesce(arrived_at >= coalesce(
        lag(arrived_at) OVER (PARTITION BY dt ORDER BY arrived_at) + INTERVAL 24 HOURS, first_expiry
    ), true)::INT AS begins
    FROM unread
    LEFT JOIN (SELECT dt, max(expires_at) AS first_expiry FROM seen_devices GROUP BY dt) USING (dt)
), numbered AS (
    -- Lifetime 0 is that of the set which the job starts with.
    SELECT *, sum(begins) OVER (PARTITION BY dt ORDER BY arrived_at) AS lifetime FROM marked
), passing AS (
    SELECT * FROM numbered
    ANTI JOIN (SELECT dt, mid, 0 AS lifetime FROM seen_devices) USING (dt, mid, lifetime)
    QUALIFY row_number() OVER (
        PARTITION BY dt, lifetime, mid ORDER BY arrived_at, partition_id, msg_offset) = 1
)
SELECT strftime(arrival_date, '%Y%m%d') AS index_day, mid, uid, ar, ch, vc, dt, hr, ts
FROM passing
QUALIFY row_number() OVER (
    PARTITION BY index_day, mid ORDER BY arrived_at DESC, partition_id DESC, msg_offset DESC) = 1
